"""Test the scalar rules and their SQL functions on edge cases. All URLs and signatures are synthetic test data."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

import pytest

from snapflow.functions import ids, links, naming, pacing, scopes, segments, times
from snapflow.functions.rule import quoted
from snapflow.functions.sql import SCALAR_RULES, register_functions
from tests.compare import rows
from tests.made_up import GUID, START, at

UNHYPHENATED_GUID = GUID.replace("-", "")

# Test cases per rule. Each tuple holds the arguments followed by the expected value.
CASES = {
    ids.repair_id: [
        (f"/Keep/{UNHYPHENATED_GUID.upper()}", f"/Keep/{GUID}"),
        (f"/Größe/{{{GUID.upper()}}}", f"/Größe/{GUID}"),
        (f"\u2003({GUID})\u0085\n", GUID),
        (f"/{UNHYPHENATED_GUID}/name", f"/{UNHYPHENATED_GUID}/name"),
        (f"/a/{{{GUID})", f"/a/{{{GUID})"),
        (f"/a/{{{UNHYPHENATED_GUID}}}", f"/a/{{{UNHYPHENATED_GUID}}}"),
        (f"/a/{UNHYPHENATED_GUID}0", f"/a/{UNHYPHENATED_GUID}0"),
        (f"/a/\u200b{UNHYPHENATED_GUID}", f"/a/\u200b{UNHYPHENATED_GUID}"),
        ("/a/" + "٣" * 32, "/a/" + "٣" * 32),
        ("", ""),
        (None, None),
    ],
    ids.resource_key: [(f"/KEEP/{UNHYPHENATED_GUID}", f"/keep/{GUID}")],
    scopes.owning_tenant: [("", "home", ""), (None, "home", "home")],
    scopes.scope_type: [
        (None, None, True, "builtin"),
        ("/ACCOUNTS/ ", None, None, "account"),
        ("/accounts//x", "t", False, "tenant"),
        ("/accounts/", "", False, None),
        ("accounts/x", "t", False, None),
    ],
    scopes.scope_id: [
        ("/Accounts/Ü 1/x/y", "t", "account", "ü 1"),
        ("/x", "T ", "tenant", "t "),
        ("x", "t", None, None),
    ],
    scopes.key_range: [
        (
            "Ünal",
            1000,
            int(hashlib.md5("ünal".encode()).hexdigest()[:8], 16) * 1000 // 2**32,
        ),
        ("any", 1, 0),
        (None, 4, None),
    ],
    links.link_file_name: [
        ("https://h/a/b%20c+d.json?x=/y#z", "b c+d.json"),
        ("https://h/%2541", "%41"),
        ("https://h/%f0%9f%99%82%EF%BF%BD", "\U0001f642\ufffd"),
        ("https://h/a%20%C3", "a%20%C3"),
        ("https://h/%C0%AF", "%C0%AF"),
        ("https://h/%-1%20", "%-1%20"),
        ("https://h/dir/", None),
        ("https://h#/f", None),
        ("s3://h/f", None),
        (" https://h/f", None),
        (None, None),
    ],
    links.link_parts: [
        (
            "a://h/x.y.json",
            {"file_name": "x.y.json", "folder": "x.y", "blob_path": "x.y/x.y.json"},
        ),
        ("a://h/x", {"file_name": "x", "folder": "x", "blob_path": "x/x"}),
    ],
    links.redact_signatures: [
        ("a?SiG=1&keysig=2&sig=#sig=3", "a?SiG=***&keysig=2&sig=***#sig=3"),
        ("'?sig=1' \"&sig=2\"\t?sig=3\n4", "'?sig=***' \"&sig=***\"\t?sig=***\n4"),
        ("?sig=***", "?sig=***"),
        ("?ſig=1", "?ſig=1"),
    ],
    naming.container_name: [
        ("n", at(minutes=29), -30, "snap-n-2025022823"),
        ("n", at(minutes=15), 765, "snap-n-2025030113"),
        (None, START, 0, None),
    ],
    naming.container_hour: [
        ("snap-a-b-2024022923", datetime(2024, 2, 29, 23, tzinfo=timezone.utc)),
        ("snap-a-2025022900", None),
        ("snap-a-2025030124", None),
        ("snap-a-20250301000", None),
        ("logs-2025030100", None),
    ],
    naming.partition_file: [(3, "tenant", 0, "3/tenant/data_0.json")],
    naming.safe_folder_name: [
        *(
            (name, "file:/store", name)
            for name in ("süd 1+2.full", "a/b", "_x", ".x", "a=1", "05:30", "é" * 127)
        ),
        *(
            (name, "hdfs://store", "~" + hashlib.md5(name.encode()).hexdigest())
            for name in ("..", "a/../b", "/a", "a/.", "", "é" * 128, "05:30")
        ),
    ],
    pacing.release_delay: [
        (7, 8, 10, 14),
        (99, 100, 10, 9),
        (5, 6, 1, 0),
        (1, 2, 0, None),
        (1, 2, None, None),
    ],
    pacing.backoff_seconds: [
        (1, 10, 100, 10),
        (3, 10, 100, 70),
        (4, 10, 100, 100),
        (999, 2**31 - 1, 5, 5),
    ],
    segments.parts_needed: [
        (0, 5, 0),
        (10, 5, 2),
        (11, 5, 3),
        (2**63 - 1, 2**63 - 1, 1),
        (1, 0, None),
    ],
    segments.segment_at: [
        (2**62 - 1, 2**31 - 1, 2**62, 2**31 - 2),
        (0, 3, 10, 0),
        (4, 3, 10, 1),
    ],
    times.stated_instant: [
        ("2025-03-01T05:30:00.0000019+05:30", at(microseconds=1)),
        ("2025-02-28T16:00-08", START),
        ("2025-03-01T00:00:01,5Z", at(seconds=1.5)),
        ("20250301T053007+0530", at(seconds=7)),
        ("2025-02-30T00:00:00Z", None),
        (" ", None),
    ],
    times.stated_offset: [
        ("2025-03-01T00:00:00-03:30", -210),
        ("2025-03-01T00:00+0545", 345),
        ("2025-03-01T00:00Z", 0),
    ],
    times.hour_start: [
        (
            datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
            datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
        ),
    ],
}


def make_arguments_df(spark, rule):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in rule.parameters.items()
    )
    return spark.createDataFrame([case[:-1] for case in CASES[rule]], schema).coalesce(
        1
    )


@pytest.fixture(scope="module")
def sql(spark):
    register_functions(spark)
    return spark.sql


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    values = (
        make_arguments_df(spark, rule)
        .select(rule(*rule.parameters).alias("value"))
        .toArrow()["value"]
    )
    assert values.to_pylist() == [case[-1] for case in CASES[rule]]


@pytest.mark.parametrize("rule", SCALAR_RULES, ids=lambda rule: rule.__name__)
def test_registered_sql_function_returns_expected_values(spark, sql, rule):
    call_expr = f"{rule.__name__}({', '.join(rule.parameters)})"
    values = sql(
        f"SELECT {call_expr} AS value FROM {{cases}}",
        cases=make_arguments_df(spark, rule),
    ).toArrow()["value"]
    assert values.to_pylist() == [case[-1] for case in CASES[rule]]


@pytest.mark.parametrize(
    "file_bytes, goal", [(10, 3), (1, 9), (10_000, 1), (2**63 - 1, 2**60 + 1)]
)
def test_plan_segments_covers_file_without_gaps_or_overlaps(sql, file_bytes, goal):
    indexes, totals, starts, ends = zip(
        *rows(sql(f"SELECT * FROM plan_segments({file_bytes}, {goal})"))
    )
    assert set(totals) == {-(-file_bytes // goal)} and indexes == tuple(
        range(totals[0])
    )
    assert (*starts, file_bytes) == (0, *ends)
    assert all(0 < end - start <= goal for start, end in zip(starts, ends))


@pytest.mark.parametrize("arguments", ["0, 5", "5, 0", "NULL, 5"])
def test_plan_segments_returns_no_rows_for_zero_or_null_sizes(sql, arguments):
    assert sql(f"SELECT * FROM plan_segments({arguments})").isEmpty()


def test_quoted_literal_round_trips_through_sql_parser(spark):
    text = 'it\'s \\n ${spark.app.name} "x"'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.instant(datetime(2025, 3, 1))
