"""From raw documents to training tokens: quality filtering, near-deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory containing ``documents``, ``labels`` and
``benchmark``. No stage truncates text, and empty input produces empty output. The three filters pass all columns
through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapflow.llm.bpe import encode_texts
from snapflow.llm.decontamination import remove_contaminated
from snapflow.llm.near_dedup import drop_near_duplicates
from snapflow.llm.quality import filter_by_quality
from snapflow.llm.queries import train_quality_classifier, load_vocabulary, read_table
from snapflow.sources.folders import ScratchDir, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier, or all documents if there are no labels.

    Null text is treated as empty, and duplicate rows are scored independently.
    """
    return filter_by_quality(docs, train_quality_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Rows with null text, no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Rows with null text are kept, and duplicate rows are checked independently.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, ``token_ids``, token count, and whether the tokens decode back to its text.

    Null text produces no tokens. Duplicate rows are kept, and all other columns are dropped.
    """
    return encode_texts(
        docs.select("doc_id", "text"), load_vocabulary(), decode=True
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trip",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet, and return the final table.

    The result is written to ``output_dir``, or to a new shared directory by default. Intermediate tables are deleted.
    """
    *filters, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in filters:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), output_dir)
