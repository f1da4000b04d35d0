"""Brute-force DuckDB reference SQL that computes the expected results of some corpus queries from the same tables."""

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")

NEAR_DUPLICATES_SQL = (_FOLDER / "near_duplicates.sql").read_text("utf-8")
EXACT_NEAREST_EMBEDDINGS_SQL = (_FOLDER / "exact_nearest_embeddings.sql").read_text(
    "utf-8"
)
BENCHMARK_OVERLAPS_SQL = (_FOLDER / "benchmark_overlaps.sql").read_text("utf-8")
ARCHIVED_PAGES_SQL = (_FOLDER / "archived_pages.sql").read_text("utf-8")
REPEATED_PASSAGES_SQL = (_FOLDER / "repeated_passages.sql").read_text("utf-8")
