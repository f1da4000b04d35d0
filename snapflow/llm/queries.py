"""Queries that apply the corpus operators to the ``NAME.parquet`` tables in a directory, one function per report."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapflow.llm import quality
from snapflow.llm.bpe import Vocabulary, encode_texts
from snapflow.llm.decontamination import find_overlaps
from snapflow.llm.html_extraction import extract_main_text
from snapflow.llm.licenses import scan_licenses
from snapflow.llm.minmax_hash import SimilarityConfig
from snapflow.llm.near_dedup import find_near_duplicate_groups
from snapflow.llm.neighbours import build_index, nearest_neighbours
from snapflow.llm.sharding import write_shards
from snapflow.llm.substring_dedup import remove_duplicate_substrings
from snapflow.llm.url_filter import UrlRule, classify_urls, train_url_model
from snapflow.llm.url_labels import generate_seed_labels
from snapflow.llm.warc_reader import read_warc, resolve_revisits
from snapflow.llm.warc_writer import write_warc
from snapflow.sources.folders import new_shared_path

VOCABULARY_FILE = "byte_bpe_50k.json"

# Hold out a quarter of the labels from training to evaluate the classifier.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"

# Language and source are deliberately excluded: with them, the classifier learns to reject entire languages and sites.
QUALITY_METADATA = ("floor(log2(n_chars))",)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (similarity threshold 0.85) and whether to keep the document."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard and shard size."""
    sharded = write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir or new_shared_path(spark, "shards"),
    )
    return sharded.select(
        "doc_id",
        "n_bytes",
        "shard",
        "local_depth",
        "shard_docs",
        "shard_bytes",
        "oversized",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.start_word) AS n_hit",
        "bigint(size(array_compact(matches.item_id))) AS n_items",
        "sha2(array_join(matches.item_id, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's payload size, digest and record details."""
    archive_dir = output_dir or new_shared_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(
        read_warc(spark, archive_dir, keep_payloads=False)
    ).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(response_fields['page-id']) AS refers_to",
        "status",
    )


def url_filter_decisions(
    spark: SparkSession, data_dir: str, rules: DataFrame | Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to a model trained on the seed labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, train_url_model(generate_seed_labels(spark)), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its location in the HTML."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "content_path",
        "by_consensus",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the ids of the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "category", "licenses", "sentence_ids")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(
        docs, load_vocabulary(tokenizer_dir), decode=True, digest=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted class, and whether its label was held out."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, keep_layout=False).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the documents in ``data_dir``, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return quality.train_quality_model(
        read_table(spark, data_dir, "documents"), labels, QUALITY_METADATA
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
