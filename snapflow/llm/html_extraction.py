"""Extract the main text of web pages using a per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long list of teasers can outscore a short article. Pages on the same host
share templates, so each page votes for the path of its best container, and text is extracted from the consensus paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.arrays import to_struct_array
from snapflow.llm.columns import sliced_udf, with_fields
from snapflow.llm.html_page import Page
from snapflow.llm.urls import url_host
from snapflow.operators.keyed import make_unique_column_name, lookup, summarize
from snapflow.sources.folders import ScratchDir, materialize

MIN_VOTES = 2

_PATH = ["host", "path_key"]
_PAGE_KEY = "xxhash64(url, html)"


def find_consensus_paths(pages_df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each ``host`` and ``path`` with at least ``min_votes``, along with its ``votes`` and ``path_key`` hash.

    Each row with a host and non-empty text casts one vote. A host may have any number of templates.
    """
    return _count_votes(_collect_page_votes(pages_df), min_votes)


def extract_main_text(
    pages_df: DataFrame, winners: DataFrame | None = None
) -> DataFrame:
    """Add or replace the ``text``, ``content_path`` and ``by_consensus`` columns on (``url``, ``html``) rows.

    Text is extracted from the host's most-voted consensus path at which the page has text. Ties are broken by longest
    path, then lexicographically. If no consensus path applies, e.g. for a null url or a single-page host, the page
    falls back to its own best path.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character references
    are decoded, and whitespace and block boundaries collapse to single spaces. Null or empty html yields empty text
    and a null path. Pages are parsed in full regardless of length or depth, duplicate rows are processed individually,
    and empty input yields empty output.

    ``winners`` defaults to :func:`find_consensus_paths` of these pages. Pass it to reuse paths from an earlier crawl.
    """
    with ScratchDir(pages_df.sparkSession) as scratch:
        votes_df = scratch.keep(_collect_page_votes(pages_df))
        winners = (
            scratch.keep(_count_votes(votes_df, MIN_VOTES))
            if winners is None
            else winners
        )
        candidates_df = votes_df.selectExpr(
            "page_key", "host", "explode(keys) AS path_key"
        )
        matched_df = lookup(
            candidates_df, winners.select(*_PATH, "path", "votes"), _PATH
        )
        best_path_expr = (
            "min(struct(-votes, -length(path), path, path_key)).path_key AS path_key"
        )
        best_df = materialize(summarize(matched_df, "page_key", best_path_expr))

    page_key, path_key = (
        make_unique_column_name(pages_df, name) for name in ("_page_key", "_path_key")
    )
    df = lookup(
        pages_df.withColumn(page_key, F.expr(_PAGE_KEY)),
        best_df.toDF(page_key, path_key),
        page_key,
        "left",
    )
    extract_udf = sliced_udf(
        _extract, "text STRING, content_path STRING, by_consensus BOOLEAN"
    )
    return with_fields(df, extract_udf(F.col("html").cast("binary"), path_key)).drop(
        page_key, path_key
    )


def _collect_page_votes(pages_df: DataFrame) -> DataFrame:
    """For each page with a host, return the path it votes for and the ``keys`` of all its candidate paths."""
    keyed_df = pages_df.select(
        F.expr(_PAGE_KEY).alias("page_key"), url_host("url").alias("host"), "html"
    )
    vote_udf = sliced_udf(
        _compute_votes, "path STRING, path_key BINARY, keys ARRAY<BINARY>"
    )
    return with_fields(
        keyed_df.filter("host <> ''"), vote_udf(F.col("html").cast("binary"))
    ).drop("html")


def _count_votes(votes_df: DataFrame, min_votes: int) -> DataFrame:
    return summarize(votes_df, [*_PATH, "path"], "count(path) AS votes").filter(
        f"votes >= {max(min_votes, 1)}"
    )


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (Page((html or b"").decode(errors="replace")) for html in htmls.to_pylist())


def _compute_votes(htmls: pa.Array) -> pa.Array:
    votes = [
        (page.path_of(best_key := page.best_key()), best_key, list(page.keys()))
        for page in _parse_pages(htmls)
    ]
    return pa.array(
        votes,
        pa.struct(
            {
                "path": pa.string(),
                "path_key": pa.binary(),
                "keys": pa.list_(pa.binary()),
            }
        ),
    )


def _extract(htmls: pa.Array, winners: pa.Array) -> pa.Array:
    texts, paths = [], []
    for page, consensus_key in zip(_parse_pages(htmls), winners.to_pylist()):
        key = page.best_key() if consensus_key is None else consensus_key
        texts.append(page.text_at(key))
        paths.append(page.path_of(key))
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        content_path=pa.array(paths, pa.string()),
        by_consensus=winners.is_valid(),
    )
