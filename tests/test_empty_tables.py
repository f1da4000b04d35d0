"""Tests that every query handles empty input tables, as found in a new deployment."""

from __future__ import annotations

from functools import partial

import pytest

from snapflow.queries.catalog import discover_queries
from tests import made_up
from tests.compare import rows, run_concurrently

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = made_up.write_tables(
        tmp_path_factory.mktemp("empty") / "name with spaces"
    )

    def run_query(name: str) -> list[tuple]:
        return rows(QUERIES[name](spark, data_dir))

    return run_concurrently({name: partial(run_query, name) for name in QUERIES})


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, name):
    assert results[name].result() == []
