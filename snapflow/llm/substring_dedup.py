"""Exact substring deduplication: remove long word sequences found in an earlier document, with one FM-index per shard.

Searching every shard for every document would be quadratic in corpus size, so shards are partitioned by content:

1. Texts are split into passages by anchor. Identical windows have identical anchors, so a passage whose anchor occurs
   in no other document cannot match. This step shuffles only offsets and hashes, never text.
2. Each shared anchor gets a routing key (``home``), usually the same as nearby anchors in its first document, so that a
   copied document is not fragmented. Routing keys are hashed to shards.
3. Each shard indexes every passage variant (``wording``) of its anchors once, under the smallest document id that
   contains it, regardless of the number of copies.
4. Passages from later documents are streamed through their shard's index, split across as many tasks as needed.

An anchor with too many variants for one index, such as one in a common footer, is replaced by window-length anchors,
each of which has a single variant. Hashes are only used for routing: every removal is an exact match on the words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapflow.llm.columns import sliced_udf, with_fields
from snapflow.llm.fm_index import FmIndex
from snapflow.llm.passages import (
    KEPT_TEXT_SCHEMA,
    PASSAGE_SCHEMA,
    cut_out,
    cut_passages,
)
from snapflow.operators.keyed import (
    make_unique_column_name,
    prefilter,
    skew_join,
    union_tables,
    summarize,
)
from snapflow.session import get_shuffle_partitions
from snapflow.sources.folders import ScratchDir, materialize

WINDOW_WORDS = 50

_TEXT_KEY = ["doc_id", "version"]
_SPAN_COLUMNS = ["first_word", "end_word", "first_byte", "end_byte"]

# Anchors with at most _SMALL_VARIANT_COUNT variants share a routing key if they fall in the same block of
# _BUCKET_WORDS words in their first document.
_SMALL_VARIANT_COUNT = 8
_BUCKET_WORDS = 4096


@dataclass(frozen=True)
class ShardingConfig:
    """Task sizing: words per index, words streamed through it per task, and passage variants per anchor.

    These settings do not affect the result.
    """

    indexed_words: int = 2**19
    streamed_words: int = 2**20
    wordings: int = 2**11


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_layout: bool = True,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove from each ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``kept_text`` and ``spans`` (zero-based ``first_word``, exclusive ``end_word``),
    replacing any existing columns with those names. Words are split on ASCII whitespace and compared without
    normalisation. Texts are never truncated, and matching uses the original texts, before any removal. With
    ``keep_layout``, the whitespace after each kept word is preserved; otherwise kept words are joined by single spaces.

    Null text is treated as empty, and texts shorter than a window are kept. Duplicates within a document, or between
    rows with the same id, are not removed, and all such rows are returned. Rows with a null id are excluded from
    matching. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    doc_id_col, version_col, spans_col = (
        make_unique_column_name(docs, f"_{name}") for name in (*_TEXT_KEY, "spans")
    )
    duplicate_spans = (
        _find_duplicate_spans(docs, window, sharding)
        .toDF(doc_id_col, version_col, spans_col)
        .hint("merge")
    )
    joined = docs.join(
        duplicate_spans,
        F.expr(f"doc_id = {doc_id_col} AND xxhash64(text) = {version_col}"),
        "left",
    )
    joined = joined.withColumn("spans", F.coalesce(spans_col, F.array())).drop(
        doc_id_col, version_col, spans_col
    )
    return with_fields(
        joined,
        sliced_udf(partial(cut_out, keep_layout=keep_layout), KEPT_TEXT_SCHEMA)(
            "text", "spans"
        ),
    )


def _find_duplicate_spans(
    docs: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return a materialized table of the sorted, disjoint ``spans`` of each text that contains duplicates."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "binary(text) AS text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        full_texts = texts.selectExpr("*", "0 AS first_word", "0 AS first_byte")
        routed = _route_passages(
            _split_passages(full_texts, window, anchor_words=max(window // 3, 1)),
            sharding,
            scratch,
        )
        if not (skewed := routed.filter("role = 'crowded'")).isEmpty():
            rerouted = _route_passages(
                _split_passages(
                    _with_span_text(skewed, texts), window, anchor_words=window
                ),
                None,
                scratch,
            )
            routed = routed.filter("role != 'crowded'").union(rerouted)

        indexed_words = (
            routed.filter("role = 'indexed'")
            .selectExpr("sum(end_word - first_word)")
            .first()[0]
            or 0
        )
        n_shards = indexed_words // sharding.indexed_words + 1
        routed = routed.selectExpr(
            "* EXCEPT (home)", f"pmod(home, {n_shards}) AS shard"
        )
        matches = _search_shards(
            scratch.keep(_with_span_text(routed, texts)), window, sharding, n_shards
        )
        spans_expr = "sort_array(collect_list(struct(first_word, end_word))) AS spans"
        return materialize(
            summarize(_merge_spans(matches, _TEXT_KEY), _TEXT_KEY, spans_expr)
        )


def _split_passages(excerpts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    split_udf = sliced_udf(
        partial(cut_passages, window=window, anchor_words=anchor_words),
        f"ARRAY<STRUCT<{PASSAGE_SCHEMA}>>",
    )
    return excerpts.withColumn("passage", F.explode(split_udf("text"))).selectExpr(
        *_TEXT_KEY,
        *(
            f"first_{unit} + passage.{bound}_{unit} AS {bound}_{unit}"
            for bound, unit in (name.split("_") for name in _SPAN_COLUMNS)
        ),
        "passage.anchor",
        "passage.wording",
    )


def _route_passages(
    passages: DataFrame, sharding: ShardingConfig | None, scratch: ScratchDir
) -> DataFrame:
    """Return the candidate spans with their routing key (``home``) and ``role``, either 'indexed' or 'streamed'.

    Spans whose anchor has more variants than ``sharding`` allows get the role 'crowded' and a null routing key instead.
    """
    passages = scratch.keep(passages)
    anchor_doc_ranges = summarize(
        passages, "anchor", "min(doc_id) AS first_doc", "max(doc_id) AS last_doc"
    )
    shared_anchors = scratch.keep(anchor_doc_ranges.filter("first_doc < last_doc"))
    candidates = scratch.keep(
        skew_join(
            prefilter(passages, shared_anchors, "anchor"),
            shared_anchors.hint("merge"),
            "anchor",
        )
    )

    first_occurrence_expr = (
        f"min(struct({', '.join([*_TEXT_KEY, *_SPAN_COLUMNS])})) AS original"
    )
    variants = summarize(
        candidates.filter("doc_id < last_doc"),
        ["anchor", "wording"],
        first_occurrence_expr,
    )
    routing_key_expr = f"""CASE WHEN count(*) > {sharding.wordings if sharding else "NULL"} THEN NULL
                    WHEN count(*) > {_SMALL_VARIANT_COUNT} THEN anchor
                    ELSE xxhash64(min(original).doc_id, min(original).first_word DIV {_BUCKET_WORDS}) END AS home"""
    spans = union_tables(
        variants.selectExpr("anchor", "original.*", "'indexed' AS role"),
        candidates.filter("doc_id > first_doc").selectExpr(
            "anchor", *_TEXT_KEY, *_SPAN_COLUMNS, "'streamed' AS role"
        ),
    )
    routed = skew_join(
        spans, summarize(variants, "anchor", routing_key_expr).hint("merge"), "anchor"
    )
    routed = routed.selectExpr(
        *_TEXT_KEY, *_SPAN_COLUMNS, "home", "IF(home IS NULL, 'crowded', role) AS role"
    )
    return scratch.keep(_merge_spans(routed, [*_TEXT_KEY, "home", "role"]))


def _merge_spans(spans: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans. A window function is safe here because each group is limited to one text."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY first_word"
    prev_max_end = f"max(end_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flags = spans.selectExpr(
        "*", f"first_word > {prev_max_end} AS follows_gap"
    )
    with_run_ids = with_gap_flags.selectExpr(
        "*", f"count_if(follows_gap) OVER ({window_spec}) AS run"
    )
    bound_exprs = (
        f"{'min' if 'first' in name else 'max'}({name}) AS {name}"
        for name in _SPAN_COLUMNS
        if name in spans.columns
    )
    return summarize(with_run_ids, [*group_cols, "run"], *bound_exprs).drop("run")


def _with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's ``text``. Spans are grouped first so that each document is joined only once."""
    non_key_cols = ", ".join(name for name in spans.columns if name not in _TEXT_KEY)
    spans_by_doc = summarize(
        spans, _TEXT_KEY, f"collect_list(struct({non_key_cols})) AS stretches"
    ).hint("merge")
    joined = (
        prefilter(texts, spans, "doc_id")
        .join(spans_by_doc, _TEXT_KEY)
        .selectExpr(*_TEXT_KEY, "text", "inline(stretches)")
    )
    return joined.withColumn(
        "text", F.expr("substring(text, first_byte + 1, end_byte - first_byte)")
    )


def _search_shards(
    excerpts: DataFrame, window: int, sharding: ShardingConfig, n_shards: int
) -> DataFrame:
    """Build each shard's index once, then replicate it to search each partition of the shard's streamed passages."""

    def build_index(indexed: pa.Table) -> pa.Table:
        index = FmIndex.of(
            indexed["text"].combine_chunks(), indexed["doc_id"].to_numpy()
        )
        return pa.table({"shard": indexed["shard"][:1], "index": [index.to_bytes()]})

    def search_index(index_table: pa.Table, streamed: pa.Table) -> pa.Table:
        index = FmIndex.from_bytes(index_table["index"][0].as_py())
        rows, starts, ends = index.matches(
            streamed["text"].combine_chunks(), streamed["doc_id"].to_numpy(), window
        )
        offsets = streamed["first_word"].to_numpy()[rows]
        span_bounds = {
            "first_word": (offsets + starts).astype(np.int32),
            "end_word": (offsets + ends).astype(np.int32),
        }
        return pa.table(
            {name: streamed[name].take(rows) for name in _TEXT_KEY} | span_bounds
        )

    def repartition_and_group(df: DataFrame, *keys: str):
        return df.repartition(
            max(get_shuffle_partitions(df.sparkSession), n_shards // 16), *keys
        ).groupBy(*keys)

    indexed, streamed = (
        excerpts.filter(f"role = '{role}'") for role in ("indexed", "streamed")
    )
    indexes = repartition_and_group(
        indexed.select("shard", "doc_id", "text"), "shard"
    ).applyInArrow(build_index, "shard LONG, index BINARY")
    partition_counts = summarize(
        streamed,
        "shard",
        f"sum(end_word - first_word) DIV {sharding.streamed_words} + 1 AS parts",
    )
    index_replicas = skew_join(indexes, partition_counts, "shard").selectExpr(
        "shard", "explode(sequence(0L, parts - 1)) AS part", "index"
    )
    salted = skew_join(streamed, partition_counts, "shard").selectExpr(
        "shard",
        "pmod(xxhash64(doc_id, first_word), parts) AS part",
        *_TEXT_KEY,
        "first_word",
        "text",
    )
    return (
        repartition_and_group(index_replicas, "shard", "part")
        .cogroup(repartition_and_group(salted, "shard", "part"))
        .applyInArrow(
            search_index, "doc_id BIGINT, version BIGINT, first_word INT, end_word INT"
        )
    )
