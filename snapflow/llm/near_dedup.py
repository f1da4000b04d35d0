"""Near-duplicate detection using min-max hash LSH, with candidates verified on their full shingle sets.

Near duplicates that share a bucket always end up in the same group, without enumerating the pairs in the bucket:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare the members of each bucket with a single pivot, which resolves a duplicate group of any size.
3. Drop buckets whose remaining members are all in one group. Remove a document from all its buckets if too few of its
   shingles occur outside its own group, which prunes the buckets caused by shared boilerplate.
4. Compare the remaining candidates exactly, in tiles of bounded size that emit only the edges between merged groups.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapflow.llm.columns import sliced_udf
from snapflow.llm.components import connected_components
from snapflow.llm.minmax_hash import SKETCH, SimilarityConfig
from snapflow.operators.keyed import (
    get_first_per_group,
    make_unique_column_name,
    skew_join,
    summarize,
)
from snapflow.sources.folders import ScratchDir, materialize

BLOCK_DOCUMENTS = 256

# A document occupies one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024

# Tiling replicates a text once per block outside its bucket's largest group. Above this replication factor it is
# cheaper to repeat steps 2 and 3 with better pivots. Neither constant affects the result.
_CHEAP_TILE_COPIES = 16
_PIVOT_PASSES = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group near duplicates, returning one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ID in the document's connected component.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and is never truncated. Null or blank text has no
    shingles and matches nothing. Rows with the same ID are deduplicated, keeping the text with the smallest hash.
    Rows with a null ID are dropped, other columns are ignored, and empty input returns an empty DataFrame.
    ``block_size`` bounds per-task memory and does not affect the result.
    """
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "text", "xxhash64(text) AS version"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sketched = docs.select(
            "doc_id",
            "version",
            sliced_udf(config.sketch, SKETCH)("text").alias("sketch"),
        )
        sketches = scratch.keep(
            get_first_per_group(sketched, "doc_id", "version").select(
                "doc_id", "sketch.*"
            )
        )
        representatives = get_first_per_group(
            sketches.filter("n_shingles > 0"), "set_key", "doc_id"
        )

        members = scratch.keep(_find_candidate_buckets(representatives))
        candidates = docs.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        texts = scratch.keep(
            get_first_per_group(candidates, "doc_id", "version").drop("version")
        )
        roots = _Linker(texts, config, block_size, scratch).roots(members)

        set_groups = _with_group_id(
            representatives.select("set_key", "doc_id"), roots
        ).drop("doc_id")
        grouped = skew_join(sketches, set_groups, "set_key", "left")
        grouped = grouped.selectExpr(
            "doc_id", "n_shingles", "coalesce(group_id, doc_id) AS component_id"
        )
        return materialize(grouped.selectExpr("*", "doc_id = component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    Rows with a null ID are retained. Ties on ID and text are broken by the JSON encoding of the other columns, so the
    result is deterministic.
    """
    kept_ids = find_near_duplicate_groups(docs, config).filter("kept").select("doc_id")
    order_col = make_unique_column_name(docs, "_place")
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), order_col)
    with_tiebreaker = docs.withColumn(
        order_col, F.expr("to_json(struct(* EXCEPT (text)))")
    )
    ranked = with_tiebreaker.withColumn(order_col, F.row_number().over(window))
    deduped = ranked.filter(F.col(order_col) == 1).drop(order_col)
    return deduped.join(
        kept_ids, deduped["doc_id"] == kept_ids["doc_id"], "left_semi"
    ).union(docs.filter("doc_id IS NULL"))


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, with each bucket's smallest ``doc_id`` as ``pivot``."""
    members = representatives.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    buckets = summarize(members, "bucket", "min(doc_id) AS pivot", "count(*) AS size")
    return skew_join(members, buckets.filter("size > 1").drop("size"), "bucket")


def _with_group_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = skew_join(
        df, roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return with_roots.withColumn("group_id", F.coalesce("root", "doc_id")).drop("root")


class _Linker:
    """Finds near-duplicate edges between bucket members. ``texts`` must contain the text of every member."""

    def __init__(
        self,
        texts: DataFrame,
        config: SimilarityConfig,
        block_size: int,
        scratch: ScratchDir,
    ):
        self._texts = texts
        self._likeness = config
        self._block = block_size
        self._scratch = scratch

    def roots(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and its component ``root`` for each member connected to one with a smaller ID."""
        roots = members.selectExpr("doc_id AS node", "doc_id AS root").limit(0)
        for _ in range(_PIVOT_PASSES):
            roots = connected_components(
                self._pivot_links(members).union(roots), self._scratch
            )
            members = self._undecided(
                _with_group_id(members.filter("doc_id <> pivot"), roots)
            )
            if members.isEmpty():
                return roots
            if members.filter(f"outer_blocks > {_CHEAP_TILE_COPIES}").isEmpty():
                break
        return connected_components(
            self._tile_links(members).union(roots), self._scratch
        )

    def _pivot_links(self, members: DataFrame) -> DataFrame:
        pairs = (
            members.filter("doc_id <> pivot")
            .select("doc_id", "pivot")
            .distinct()
            .join(self._texts, "doc_id")
        )
        pairs = skew_join(
            pairs,
            self._texts.selectExpr("doc_id AS pivot", "text AS pivot_text"),
            "pivot",
        )
        is_similar = sliced_udf(self._likeness.confirm, "BOOLEAN")
        # sliced_udf sizes its slices by the first argument, so pass the longer text first.
        text_is_longer = F.octet_length("text") >= F.octet_length("pivot_text")
        longer = F.when(text_is_longer, F.col("text")).otherwise(F.col("pivot_text"))
        shorter = F.when(text_is_longer, F.col("pivot_text")).otherwise(F.col("text"))
        return pairs.filter(is_similar(longer, shorter)).selectExpr(
            "doc_id AS a", "pivot AS b"
        )

    def _undecided(self, members: DataFrame) -> DataFrame:
        """Return the members that could still match another group, with their bucket's next pivot and block counts.

        Members of a bucket's largest group are assigned to its inner blocks, and all others to its outer blocks.
        """
        members = members.select("bucket", "doc_id", "n_shingles", "group_id")
        mixed_buckets = summarize(
            members, "bucket", "min(group_id) < max(group_id) AS mixed"
        ).filter("mixed")
        members = self._scratch.keep(
            skew_join(members, mixed_buckets, "bucket", "left_semi")
        )
        members = self._scratch.keep(members.join(self._linkable(members), "doc_id"))

        slots_expr = f"sum(ceil(n_shingles / {_SHINGLES_PER_SLOT})) AS places"
        groups = summarize(
            members,
            ["bucket", "group_id"],
            slots_expr,
            "min(struct(n_private, doc_id)) AS plainest",
        )
        buckets = summarize(
            groups,
            "bucket",
            "min(plainest).doc_id AS pivot",
            "min(plainest).n_private AS least_private",
            "max(struct(places, group_id)).group_id AS largest_group",
            f"ceil(max(places) / {self._block}) AS inner_blocks",
            f"ceil((sum(places) - max(places)) / {self._block}) AS outer_blocks",
        )
        members = skew_join(members, buckets.filter("outer_blocks > 0"), "bucket")
        # Upper bound on Jaccard similarity: any match adds at least ``least_private`` shingles to the union.
        can_match = self._likeness.reached(
            F.expr("n_shingles - n_private"), F.expr("n_shingles + least_private")
        )
        return self._scratch.keep(members.filter(can_match))

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Return the documents that share enough shingles with other groups to meet the threshold.

        ``n_private`` counts the document's shingles that occur in no other group.
        """
        docs = members.select("doc_id", "n_shingles", "group_id").distinct()
        shingles = sliced_udf(self._likeness.shingles, "ARRAY<BIGINT>")("text")
        exploded = docs.join(self._texts, "doc_id").select(
            "doc_id", "group_id", F.explode(shingles).alias("shingle")
        )
        shared = summarize(
            exploded, "shingle", "min(group_id) < max(group_id) AS mixed"
        ).filter("mixed")
        counts = summarize(
            skew_join(exploded, shared, "shingle", "left_semi"),
            "doc_id",
            "count(*) AS n_common",
        )
        candidates = docs.join(counts, "doc_id").filter(
            self._likeness.reached(F.col("n_common"), F.col("n_shingles"))
        )
        return candidates.selectExpr("doc_id", "n_shingles - n_common AS n_private")

    def _tile_links(self, members: DataFrame) -> DataFrame:
        """Compare documents exactly within each tile and return the edges between merged groups.

        A tile pairs an outer block ``i`` with a block ``j >= i``. Inner blocks are numbered after outer blocks.
        """
        config = self._likeness

        def find_group_edges(tile: pa.Table) -> pa.Table:
            old_ids = tile["group_id"].to_numpy()
            new_ids = config.merge_groups(tile["text"].combine_chunks(), old_ids)
            return pa.table(
                {"a": old_ids[old_ids != new_ids], "b": new_ids[old_ids != new_ids]}
            )

        inner = "outer_blocks + pmod(xxhash64(doc_id), inner_blocks)"
        outer = "pmod(xxhash64(doc_id), outer_blocks)"
        replicated = members.join(self._texts, "doc_id").selectExpr(
            "*",
            f"if(group_id = largest_group, {inner}, {outer}) AS block",
            "explode(sequence(0, outer_blocks - 1 + if(group_id = largest_group, 0, inner_blocks))) AS other",
        )
        tiles = replicated.selectExpr(
            "bucket",
            "least(block, other) AS i",
            "greatest(block, other) AS j",
            "group_id",
            "text",
        )
        id_type = dict(tiles.dtypes)["group_id"]
        return tiles.groupBy("bucket", "i", "j").applyInArrow(
            find_group_edges, f"a {id_type}, b {id_type}"
        )
