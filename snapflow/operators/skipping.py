"""Data skipping: turn a table of lookup keys into a predicate that is pushed down to the Parquet scan.

Join conditions cannot be pushed down to a scan, but filters on literals can. Parquet checks them against the min/max
statistics of every row group and page, and also checks equality predicates against dictionaries and Bloom filters.
The predicate has a bounded number of terms, so it may return false positives; the subsequent join removes them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.functions.rule import quoted

# Maximum number of terms per filter, and of rows collected to the driver to build them.
MAX_TERMS = 128
MAX_FETCHED = 8192

# Maximum number of filter terms when there are too many string keys to list individually.
MAX_TEXT_SPANS = 8

# For spans with known files: maximum number of scans, each with its own filter, and of rows collected to plan them.
MAX_SCANS = 32
MAX_PLACES = 2**16

# A point lookup in a sorted file reads one page plus the page index of its row group.
PAGE_ROWS = 512
ROW_GROUP_ROWS = 128 * PAGE_ROWS

Key = int | str
Span = tuple[Key, Key]


@dataclass(frozen=True)
class KeyCover:
    """Sorted, disjoint, inclusive ``spans`` that contain all lookup keys, and no other keys if ``is_exact``."""

    spans: Sequence[Span]
    has_null: bool
    is_exact: bool

    def sql(self, column: str) -> str:
        """Return a SQL predicate that tests whether ``column`` falls in any span. Nulls never match."""
        if not self.spans:
            return "false"
        terms = " OR ".join(_range_predicate(column, *span) for span in self.spans)
        return f"({_range_predicate(column, self.spans[0][0], self.spans[-1][1])} AND ({terms}))"


def compute_key_cover(
    lookup_keys: DataFrame, first: str, last: str | None = None, terms: int = MAX_TERMS
) -> KeyCover:
    """Compute spans covering the integer or string keys in column ``first``, or the ranges from ``first`` to ``last``.

    If more than ``terms`` spans are needed, merge across the narrowest gaps and any gaps that would skip little data.
    """
    spans = lookup_keys.selectExpr(
        f"{first} AS first", f"{last or first} AS last"
    ).distinct()
    collected = spans.take(MAX_FETCHED + 1)
    is_complete = len(collected) <= MAX_FETCHED
    if not is_complete:
        collected = _coarsen_spans(spans).collect()
    merged = _merge_spans(
        sorted(tuple(span) for span in collected if span.first is not None)
    )
    has_null = any(span.first is None for span in collected)
    if is_complete and len(merged) <= terms:
        return KeyCover(merged, has_null, is_exact=True)
    return KeyCover(
        _simplify_spans(_merge_narrowest_gaps(merged, terms)), has_null, is_exact=False
    )


def with_data_file(df: DataFrame) -> DataFrame:
    """Add ``data_file``, a hash of each row's source file path. Filtering on it prunes files before any task starts."""
    return df.withColumn("data_file", F.xxhash64("_metadata.file_path"))


def read_rows_at_locations(
    df: DataFrame, column: str, locations: DataFrame
) -> DataFrame:
    """Filter the output of :func:`with_data_file` to a superset of the rows at ``locations``, returning each row once.

    A location is a ``data_file`` and a span from ``first`` to ``last`` of the integer ``column``. A single filter over
    many scattered locations would skip few rows, so nearby locations share a scan restricted to their own files.
    With too many locations, merge them per file; if there are also too many files, fall back to one scan of all files.
    """
    per_file = locations.groupBy("data_file").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    for candidates in (locations, per_file):
        collected = candidates.select("data_file", "first", "last").take(MAX_PLACES + 1)
        if len(collected) <= MAX_PLACES:
            return reduce(
                DataFrame.union,
                map(df.where, _build_scan_filters(column, collected)),
                df.filter("false"),
            )
    return df.filter(compute_key_cover(locations, "first", "last").sql(column))


def get_lookup_write_options(column: str, is_sorted: bool) -> dict[str, str]:
    """Return Parquet write options tuned for lookups on ``column``.

    Sorted files use small pages and no dictionary encoding, since reading any page would also read the dictionary.
    Unsorted files use a Bloom filter so that whole files can be skipped; its false positive rate is low enough for all
    terms of a filter combined.
    """
    if is_sorted:
        return {
            "parquet.page.row.count.limit": str(PAGE_ROWS),
            "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
            "parquet.enable.dictionary": "false",
        }
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(0.01 / MAX_TERMS),
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def _build_scan_filters(
    column: str, locations: Sequence[tuple[int, int, int]]
) -> Iterator[str]:
    """Yield one filter per scan. Their key ranges are disjoint, so no row matches twice even if scans share a file."""
    spans = _merge_spans(sorted((first, last) for _, first, last in locations))
    scans = list(
        batched(_merge_narrowest_gaps(spans, MAX_SCANS * MAX_TERMS), MAX_TERMS)
    )
    scan_starts = [scan[0][0] for scan in scans]
    files_per_scan = [set() for _ in scans]
    for data_file, first, _ in locations:
        files_per_scan[bisect_right(scan_starts, first) - 1].add(f"{data_file}L")
    for scan, scan_files in zip(scans, files_per_scan):
        cover = KeyCover(scan, has_null=False, is_exact=False)
        yield f"{cover.sql(column)} AND data_file IN ({', '.join(sorted(scan_files))})"


def _coarsen_spans(spans: DataFrame) -> DataFrame:
    """Return one span for each of at most :data:`MAX_FETCHED` equal-width buckets. All string keys share one bucket."""
    bucket_expr = "first IS NULL"
    if dict(spans.dtypes)["first"] != "string":
        min_key, max_key = spans.selectExpr("min(first)", "max(first)").first()
        bucket_expr = f"shiftright(bigint(first), {((max_key - min_key) // (MAX_FETCHED - 2)).bit_length()})"
    return spans.groupBy(F.expr(bucket_expr)).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )["first", "last"]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for first, last in spans:
        if merged and (first <= merged[-1][1] or _gap(merged[-1][1], first) == 1):
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def _merge_narrowest_gaps(spans: Sequence[Span], terms: int) -> list[Span]:
    widest_gap_indices = nlargest(
        terms - 1,
        range(1, len(spans)),
        key=lambda i: _gap(spans[i - 1][1], spans[i][0]),
    )
    split_points = [0, *sorted(widest_gap_indices), len(spans)] if spans else []
    return [
        (spans[start][0], spans[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _simplify_spans(spans: list[Span]) -> list[Span]:
    """Merge into the fewest spans that at most double the total width. Strings have no width, so keep their widest gaps.

    Each term adds a cost for every row read, and the JVM does not JIT-compile the generated code for a long filter.
    """
    if not spans or isinstance(spans[0][0], str):
        return _merge_narrowest_gaps(spans, MAX_TEXT_SPANS)
    candidates = (
        _merge_narrowest_gaps(spans, terms) for terms in range(1, len(spans) + 1)
    )
    return next(
        candidate
        for candidate in candidates
        if _total_width(candidate) <= 2 * _total_width(spans)
    )


def _total_width(spans: Iterable[Span]) -> int:
    return sum(last - first + 1 for first, last in spans)


def _gap(lower: Key, upper: Key) -> int:
    """Return the distance between two keys. Strings with a longer common prefix are closer."""
    return (
        -len(commonprefix([lower, upper])) if isinstance(lower, str) else upper - lower
    )


def _range_predicate(column: str, first: Key, last: Key) -> str:
    low, high = (
        quoted(key) if isinstance(key, str) else f"{key}L" for key in (first, last)
    )
    return (
        f"{column} = {low}"
        if first == last
        else f"{column} >= {low} AND {column} <= {high}"
    )
