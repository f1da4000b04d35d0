"""Tests for the URL filter on synthetic data: held-out accuracy, rules and malformed URLs."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.ml.feature import HashingTF

from snapflow.llm import queries
from snapflow.llm.url_filter import UrlRule, classify_urls, train_url_model
from snapflow.llm.url_labels import LOOKALIKE_WORDS, generate_seed_labels
from tests.compare import rows
from tests.llm.corpus import table, with_conflicting_columns, random_words

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs where "casino" is blocked only in the host and "keygen" only in the path."""
    templates = {
        "https://{}-casino.example/page": True,
        "https://{}.example/casino/history": False,
        "http://{}.example/keygen/get": True,
        "http://keygen.{}.example/page": False,
        "https://www.{}.example/": False,
    }
    return [
        (template.format(name), blocked)
        for name in random_words(seed, count)
        for template, blocked in templates.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = table(
        spark,
        [*generate_labelled_urls(1, 60), (None, True), ("http://a.example/", None)] * 2,
        LABELLED_URLS_SCHEMA,
    )
    return train_url_model(with_conflicting_columns(labelled_df, "label", "features"))


def test_accuracy_on_unseen_hosts(spark, model):
    predictions = rows(
        classify_urls(
            table(spark, generate_labelled_urls(2, 100), LABELLED_URLS_SCHEMA), model
        ),
        "blocked",
        "verdict",
    )
    assert sum(
        blocked == (verdict == "block") for blocked, verdict in predictions
    ) >= 0.98 * len(predictions)


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule("block", "test", "/"),
        UrlRule("allow", "shop.test", "/en/"),
        UrlRule("allow", "example", "/fr/"),
        UrlRule("allow", "tie.example"),
        UrlRule("block", "tie.example"),
    ]
    cases = [
        (
            "http://A-Casino.Shop.TEST/en/X?a=/b#c",
            "a-casino.shop.test",
            "/en/X",
            "shop.test/en/",
            "allow",
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", "block"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
        ("http://test/", "test", "/", "test/", "block"),
        ("http://tie.example", "tie.example", "", "tie.example", "block"),
        (
            "http://a-casino.example/fr/",
            "a-casino.example",
            "/fr/",
            "example/fr/",
            "allow",
        ),
        (
            "http://a-casino.example/page#/fr/",
            "a-casino.example",
            "/page",
            None,
            "block",
        ),
        ("http://www.É.example?to=http://b.test/", "www.É.example", "", None, "allow"),
    ]
    predictions_df = classify_urls(
        table(spark, [case[:1] for case in cases], "url STRING"), model, rules
    )
    assert rows(predictions_df, "url", "host", "path", "rule", "verdict") == sorted(
        cases
    )


def test_scores_match_reference_sum_over_ngrams(spark, model):
    get_bucket = HashingTF(numFeatures=model.features.buckets).indexOf
    weights = model.regression.coefficients

    def compute_reference_score(host: str, path: str) -> float:
        padded_parts = {
            prefix: re.sub(r"[\W_]+", " ", f" {part.lower()} ")
            for prefix, part in (("h", host), ("p", path))
        }
        buckets = {
            get_bucket(prefix + text[start : start + size])
            for prefix, text in padded_parts.items()
            for size in (3, 4, 5)
            for start in range(len(text) - size + 1)
        }
        margin = (
            sum(weights[bucket] for bucket in buckets) / math.sqrt(len(buckets) or 1)
            + model.regression.intercept
        )
        return 1 / (1 + math.exp(-margin))

    urls = table(
        spark,
        [
            *generate_labelled_urls(3, 1),
            ("http://É.example/aaaaaa", None),
            (None, None),
        ],
        LABELLED_URLS_SCHEMA,
    )
    for host, path, score in rows(
        classify_urls(urls, model), "host", "path", "block_score"
    ):
        assert score == pytest.approx(compute_reference_score(host, path))


def test_large_rule_set_with_skewed_host(spark, model):
    rules = spark.range(100_000).selectExpr(
        "'block' AS verdict",
        "IF(id % 2 = 0, 'Big.example', id || '.example') AS host",
        "IF(id % 2 = 0, '/user/' || id || '/', NULL) AS path",
    )
    urls_expr = "array('http://m.big.example/user/' || id || '/x', 'http://www.' || id || '.example/')"
    predictions_df = classify_urls(
        spark.range(99_000, 101_000).selectExpr("id", f"explode({urls_expr}) AS url"),
        model,
        rules,
    )
    expected = [
        (n, f"{n}.example" if n % 2 else f"big.example/user/{n}/")
        for n in range(99_000, 100_000)
    ]
    assert rows(predictions_df.filter("rule IS NOT NULL"), "id", "rule") == expected


def test_seed_model_distinguishes_blocked_words_from_lookalikes(spark):
    hand_labelled = [
        ("http://gambling.example.com", True),
        ("http://sex.example.com/nude", True),
        ("http://bugtracker.example.org", False),
        ("http://www.essex.example.org/roads", False),
    ]
    held_out = generate_seed_labels(spark, 3000, seed=2).union(
        table(spark, hand_labelled, LABELLED_URLS_SCHEMA)
    )
    predictions = rows(
        classify_urls(held_out, train_url_model(generate_seed_labels(spark))),
        "url",
        "blocked",
        "verdict",
    )
    is_correct = {
        url: blocked == (verdict == "block") for url, blocked, verdict in predictions
    }
    blocked_results = [is_correct[url] for url, blocked, _ in predictions if blocked]
    lookalike_results = [
        correct
        for url, correct in is_correct.items()
        if set(re.split(r"\W", url)) & set(LOOKALIKE_WORDS)
    ]
    assert all(
        sum(results) >= 0.95 * len(results) > 900
        for results in (blocked_results, lookalike_results)
    )
    assert all(is_correct[url] for url, _ in hand_labelled)


def test_query_applies_matching_rule_or_falls_back_to_model(spark, data_root):
    verdicts = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    for page in queries.url_filter_decisions(spark, f"{data_root}/sf0.1").collect():
        matching_rules = [
            rule for rule in verdicts if f".{rule}" in f".{page.host}{page.path}"
        ]
        assert page.rule == max(matching_rules, key=len, default=None)
        has_blocked_word = re.search("casino|pills|bets|adult|spam|ads-", page.host)
        assert page.verdict == verdicts.get(
            page.rule, "block" if has_blocked_word else "allow"
        ), page


def test_edge_case_rows(spark, model):
    long_path = "/" + "a\n" * 100_000
    urls = table(
        spark,
        [
            (None,),
            (None,),
            ("",),
            ("no.scheme/x",),
            ("://",),
            (f"x://u@h:80{long_path}",),
        ],
        "url STRING",
    )
    urls = with_conflicting_columns(
        urls,
        "host",
        "Verdict",
        "rule",
        "_grams",
        "_ruling",
        "features",
        "prediction",
        "probability",
    )
    predictions = classify_urls(urls, model).toArrow()
    assert rows(predictions, "host", "path", "prediction") == [("", "", "mine")] * 5 + [
        ("u@h:80", long_path, "mine")
    ]
    assert len(set(rows(predictions, "host", "block_score", "verdict"))) == 2
    assert rows(classify_urls(table(spark, [], "url STRING"), model)) == []


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_single_class_or_empty_labels(spark, labels, verdict):
    model = train_url_model(
        table(
            spark,
            [("http://a.example/", label) for label in labels],
            LABELLED_URLS_SCHEMA,
        )
    )
    assert rows(
        classify_urls(table(spark, [("http://b.example/",)], "url STRING"), model),
        "verdict",
    ) == [(verdict,)]
