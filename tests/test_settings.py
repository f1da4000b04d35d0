"""Tests for applying updates to the startup settings and for their effect on notification intake."""

from __future__ import annotations

import pytest

from snapflow.jobs.settings import get_sidecar_destination
from snapflow.operators.settings import apply_updates
from snapflow.plans.release import Destination
from snapflow.queries.settings import intake_change_impact
from snapflow.sources.inputs import Inputs
from tests import made_up
from tests.compare import rows
from tests.made_up import at, update


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("settings"),
        type_settings=[
            made_up.settings("a", enabled_copy=False, allowed_tenants=["x"]),
            made_up.settings("b"),
            made_up.settings("c"),
        ],
        setting_updates=[
            update(1, "enabled_copy", "A : TRUE; c:true", at(days=2)),
            update(2, "enabled_copy", "a:false;b:true", at(days=1)),
            update(3, "segment_mb", "a:4096;new:1"),
            update(3, "allowed_tenants", "b: X ,,y;c:"),
            update(4, "partition_count", "a:9"),
            update(4, "batch_limit", "a:many"),
            update(4, "sidecars", ""),
            update(5, "sidecars", "Account: Out1; queue:derived"),
            update(6, "sidecars", ""),
        ],
        notifications=[
            made_up.notification(n, n, resource_type=name)
            for n, name in enumerate("aAbc")
        ]
        * 2,
        source_blocks=[block for n in range(4) for block in made_up.blocks(n, 1)],
    )
    return Inputs(spark, data_dir)


def test_latest_accepted_update_replaces_only_its_setting(inputs):
    settings = apply_updates(inputs.type_settings, inputs.setting_updates)
    assert rows(
        settings,
        "resource_type",
        "enabled_copy",
        "segment_bytes",
        "allowed_tenants",
        "partition_count",
    ) == [
        ("a", True, 2**32, None, 2),
        ("b", None, None, ["x", "y"], 2),
        ("c", True, None, [], 2),
        ("new", None, 2**20, None, None),
    ]


def test_rejected_update_leaves_settings_unchanged(inputs):
    rejected_df = inputs.setting_updates.filter("update_id = 4")
    assert rows(apply_updates(inputs.type_settings, rejected_df)) == rows(
        inputs.type_settings
    )


def test_changed_intake_outcomes_are_counted_per_type(spark, inputs):
    assert rows(intake_change_impact(spark, inputs.root)) == [
        ("a", "disabled", "accepted", 2),
        ("b", "accepted", "missing_config", 1),
    ]


def test_accepted_updates_change_sidecar_destination(inputs):
    startup = Destination("out0", "first")
    destinations = [
        get_sidecar_destination(
            inputs.setting_updates.filter(f"update_id <= {n}"), startup
        )
        for n in (3, 4, 5, 6)
    ]
    assert destinations == [startup, startup, Destination("Out1", "derived"), None]
