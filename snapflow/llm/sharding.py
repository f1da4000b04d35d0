"""Size-bounded sharding using extendible hashing (Fagin et al., "Extendible Hashing").

Each shard is identified by a bit prefix of its documents' hashes. Only buckets over the size limit are split on the
next bit, so as the corpus grows, documents in all other shards keep their assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.columns import with_fields
from snapflow.operators.keyed import (
    make_unique_column_name,
    lookup,
    union_tables,
    summarize,
)
from snapflow.sources.folders import ScratchDir, materialize

# Small enough for a data loader to hold and shuffle many shards at once.
SHARD_BYTES = 8 * 2**20

# Additional prefix bits resolved in each pass over the sizes, for buckets that are still too large.
_BITS_PER_PASS = 12


def plan_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return the non-empty buckets: ``prefix`` (a bit string), ``shard_docs``, ``shard_bytes`` and ``oversized``.

    A document's size is the UTF-8 byte length of its ``text``, or 0 if null. Rows with the same key, including null,
    share a bucket and are all counted. A bucket exceeds ``max_bytes`` only if all its rows have the same hash (e.g. one
    very long document), in which case it is flagged ``oversized``. Empty input produces no buckets.
    """
    if max_bytes <= 0:
        raise ValueError("max_bytes must be positive")
    with ScratchDir(docs.sparkSession) as scratch:
        pending = scratch.keep(
            docs.select(F.xxhash64(key).alias("hash"), _text_bytes().alias("n_bytes"))
        )
        pending, depth, leaf_buckets = (
            pending.withColumn("bits", _bits(F.col("hash"))),
            0,
            [],
        )
        while True:
            buckets = scratch.keep(
                _split(
                    pending, depth, depth := min(depth + _BITS_PER_PASS, 64), max_bytes
                )
            )
            leaf_buckets.append(buckets.filter("NOT splits").drop("splits"))
            if buckets.filter("splits").isEmpty():
                break
            pending = pending.join(
                buckets.filter("splits"),
                F.expr(f"left(bits, {depth}) = prefix"),
                "left_semi",
            )
        return materialize(
            union_tables(*leaf_buckets).withColumn(
                "oversized", F.col("shard_bytes") > max_bytes
            )
        )


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Assign each row to a shard from :func:`plan_shards`.

    Adds ``n_bytes``, ``shard`` (``s`` followed by the prefix), ``local_depth``, ``shard_docs``, ``shard_bytes`` and
    ``oversized``, replacing any existing columns with those names.
    """
    buckets = plan_shards(docs, max_bytes, key)
    n_buckets, max_depth = buckets.selectExpr(
        "count(*)", "coalesce(max(length(prefix)), 0)"
    ).first()
    # Cap the directory at a few slots per bucket, so that two large documents with a long common hash prefix cannot
    # double it repeatedly. The rare buckets deeper than the cap share a slot.
    global_depth = min(max_depth, n_buckets.bit_length() + 1)

    slot_col = make_unique_column_name(docs, "_slot")
    entries_col = make_unique_column_name(docs, "_entries")
    bits = _bits(F.xxhash64(key))
    directory = materialize(_directory(buckets, global_depth)).toDF(
        slot_col, entries_col
    )
    joined = lookup(
        docs.withColumn(slot_col, _number(F.substring(bits, 1, global_depth))),
        directory,
        slot_col,
    )
    shard_entry = F.get(
        F.filter(
            entries_col,
            lambda entry: F.concat(F.lit("s"), bits).startswith(entry["shard"]),
        ),
        0,
    )
    return with_fields(joined, shard_entry.withField("n_bytes", _text_bytes())).drop(
        slot_col, entries_col
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, one Parquet file per shard, and return the table.

    Rows in each file are sorted by key hash, giving a reproducible pseudo-random order. A hot key can make an oversized
    shard arbitrarily large, so these shards are salted across tasks and may span multiple files.
    """
    assigned = assign_shards(docs, max_bytes, key)
    salt = F.expr(
        f"if(oversized, pmod(xxhash64(text, spark_partition_id()), ceil(shard_bytes / {max_bytes})), 0)"
    )
    salt_col = make_unique_column_name(assigned, "_part")
    repartitioned = (
        assigned.withColumn(salt_col, salt)
        .repartition("shard", salt_col)
        .drop(salt_col)
    )
    ordered = repartitioned.sortWithinPartitions("shard", F.xxhash64(key))
    ordered.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _split(
    df: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets as needed from ``start_depth`` to ``end_depth``. ``splits`` flags those that need another pass."""
    prefix_stats = summarize(
        df,
        f"left(bits, {end_depth}) AS cell",
        *(
            "count(*) AS n_docs",
            "sum(n_bytes) AS n_bytes",
            "min(hash) AS least",
            "max(hash) AS greatest",
        ),
    )
    buckets = summarize(
        prefix_stats.selectExpr(
            "*", f"explode(sequence({start_depth}, {end_depth})) AS depth"
        ),
        "left(cell, depth) AS prefix",
        "sum(n_docs) AS shard_docs",
        "sum(n_bytes) AS shard_bytes",
        f"sum(n_bytes) > {max_bytes} AND min(least) < max(greatest) AS splits",
    )
    children = buckets.filter("splits").selectExpr(
        "explode(array(prefix || '0', prefix || '1')) AS prefix", "true AS made"
    )
    reachable = (
        buckets.join(children, "prefix", "left")
        .filter(f"made OR length(prefix) = {start_depth}")
        .drop("made")
    )
    return reachable.filter(f"NOT splits OR length(prefix) = {end_depth}")


def _directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Map each ``depth``-bit slot to its buckets. A shallower bucket fills every slot that starts with its prefix."""
    slots = F.sequence(*(_number(F.rpad("prefix", depth, pad_bit)) for pad_bit in "01"))
    entry = "struct('s' || prefix AS shard, length(prefix) AS local_depth, shard_docs, shard_bytes, oversized)"
    return summarize(
        buckets.withColumn("slot", F.explode(slots)),
        "slot",
        f"collect_list({entry}) AS entries",
    )


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _bits(hash_col: Column) -> Column:
    return F.lpad(F.bin(hash_col), 64, "0")


def _number(bits: Column) -> Column:
    return F.conv(F.concat(F.lit("0"), bits), 2, 10).cast("bigint")
