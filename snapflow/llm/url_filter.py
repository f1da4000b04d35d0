"""URL filtering with logistic regression on hashed character n-grams, plus allow/block rules that override the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapflow.llm.urls import url_host, url_path
from snapflow.operators.keyed import make_unique_column_name, lookup, summarize
from snapflow.sources.folders import ScratchDir, materialize


class UrlRule(NamedTuple):
    """An allow/block rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class NGramFeaturizer:
    """Extracts case-insensitive character n-grams of the given ``sizes``, separately for a URL's host and path.

    Each part is padded with spaces and runs of punctuation collapse to a single space, so a word produces the same
    n-grams regardless of its position.
    """

    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**18

    def with_vector(self, urls: DataFrame, output_col: str) -> DataFrame:
        """Add a feature vector for ``url``, L2-normalized so that long URLs do not outweigh short ones."""
        ngrams_col = make_unique_column_name(urls, "_grams")
        hashed_col = make_unique_column_name(urls, "_hashed")
        urls = urls.withColumn(
            ngrams_col,
            F.concat(self._of("h", url_host("url")), self._of("p", url_path("url"))),
        )
        urls = HashingTF(
            inputCol=ngrams_col,
            outputCol=hashed_col,
            numFeatures=self.buckets,
            binary=True,
        ).transform(urls)
        return (
            Normalizer(inputCol=hashed_col, outputCol=output_col)
            .transform(urls)
            .drop(ngrams_col, hashed_col)
        )

    def _of(self, prefix: str, url_part: Column) -> Column:
        padded = F.regexp_replace(
            F.concat(F.lit(" "), F.lower(url_part), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
        )
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
                for size in self.sizes
            )
        )
        return F.transform(ngrams, lambda ngram: F.concat(F.lit(prefix), ngram))


@dataclass(frozen=True)
class UrlModel:
    """A URL scoring model. If ``regression`` is None, every URL is scored as ``base_rate``."""

    features: NGramFeaturizer
    regression: LogisticRegressionModel | None
    base_rate: float

    def with_score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability that ``url`` should be blocked."""
        if self.regression is None:
            return urls.withColumn("block_score", F.lit(self.base_rate))
        features_col = make_unique_column_name(urls, "_vector")
        probability_col = make_unique_column_name(urls, "_odds")
        regression = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        scored = regression.transform(self.features.with_vector(urls, features_col))
        return scored.withColumn(
            "block_score", vector_to_array(F.col(probability_col))[1]
        ).drop(features_col, probability_col)


def train_url_model(
    labelled_urls: DataFrame,
    featurizer: NGramFeaturizer = NGramFeaturizer(),
    reg_param: float = 1e-6,
    max_examples: int = 200_000,
) -> UrlModel:
    """Fit a model on up to ``max_examples`` distinct rows of ``url`` and boolean ``blocked``, sampled by URL hash.

    Rows with a null in either column are dropped. If only one class remains, every URL is scored as that class;
    if no rows remain, every score is 0.
    """
    examples = (
        labelled_urls.selectExpr("url", "CAST(blocked AS DOUBLE) AS label")
        .dropna()
        .distinct()
    )
    with ScratchDir(labelled_urls.sparkSession) as scratch:
        examples = scratch.keep(
            examples.orderBy(F.xxhash64("url"), "label").limit(max_examples)
        )
        base_rate = examples.selectExpr("avg(label)").first()[0] or 0.0
        if base_rate in (0, 1):
            return UrlModel(featurizer, None, base_rate)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
        )
        regression = estimator.fit(featurizer.with_vector(examples, "features"))
        return UrlModel(
            featurizer,
            regression.setPredictionCol("").setRawPredictionCol(""),
            base_rate,
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame | Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``, replacing any columns with those names.

    ``rules`` may be a DataFrame of any size with the fields of :class:`UrlRule`. The longest matching rule applies,
    with ties going to the longer host, then to the blocking rule. If no rule matches, a score of at least ``threshold``
    blocks the URL. A URL that is null or lacks ``://`` is scored with an empty host and path. URLs are never truncated,
    duplicate rows are classified individually, and empty input produces empty output.

    Pages are shuffled only if the URLs that match a rule are too many to broadcast, and are never partitioned by host.
    """
    if not isinstance(rules, DataFrame):
        columns = {
            name: pa.array([getattr(rule, name) for rule in rules], pa.string())
            for name in UrlRule._fields
        }
        rules = pages.sparkSession.createDataFrame(pa.table(columns))
    key_col = make_unique_column_name(pages, "_url_key")
    match_col = make_unique_column_name(pages, "_ruling")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    parsed = parsed.withColumn(key_col, F.unhex(F.md5(F.concat("host", "path"))))
    rule_matches = materialize(
        _match_rules(parsed.selectExpr(f"{key_col} AS url_key", "host", "path"), rules)
    )
    scored = model.with_score(
        lookup(parsed, rule_matches.toDF(key_col, match_col), key_col, "left")
    )
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    verdict_columns = {
        "rule": F.col(match_col).rule,
        "verdict": F.coalesce(F.col(match_col).verdict, model_verdict),
    }
    return scored.withColumns(verdict_columns).drop(key_col, match_col)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule for each URL that matches at least one.

    Each URL is expanded to its host and parent domains, and its path is truncated to each prefix length used by that
    domain's rules. This keeps matching an equi-join, no matter how many rules a domain has.
    """
    rules = rules.select(
        F.translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    rules = summarize(rules, ["domain", "prefix"], "max(verdict) AS verdict")
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    depths_sql = f"sequence(1, size(split(host, '[.]', {max_depth})))"
    url_domains = urls.selectExpr(
        "*",
        f"explode(transform({depths_sql}, depth -> substring_index(host, '.', -depth))) AS domain",
    )
    prefix_lengths = rules.selectExpr(
        "domain", "length(prefix) AS prefix_length"
    ).distinct()
    candidates = lookup(url_domains, prefix_lengths, "domain").selectExpr(
        "url_key", "domain", "left(path, prefix_length) AS prefix"
    )
    best_match_sql = "max(struct(length(domain || prefix), length(domain), domain || prefix AS rule, verdict)) AS ruling"
    return summarize(
        lookup(candidates, rules, ["domain", "prefix"]), "url_key", best_match_sql
    )
