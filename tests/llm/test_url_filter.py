"""Tests for URL filtering. All URLs are synthetic."""

import random

import numpy as np
import pytest

from scanward.llm import url_filter
from scanward.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(ALLOW, "tie.test"),
    UrlRule(BLOCK, "tie.test"),
)


@pytest.fixture(scope="module")
def neutral(spark):
    return train_url_model(
        spark.createDataFrame(
            [(None, True), ("http://a.test", None)], LABELLED_URL_SCHEMA
        )
    )


def test_logistic_regression_matches_newtons_method():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    targets = (features @ np.linspace(-1, 1, 6) > rng.logistic(size=300)).astype(float)
    expected_weights = np.zeros(6)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ expected_weights))
        hessian = features.T * probabilities * (
            1 - probabilities
        ) @ features + url_filter.L2_PENALTY * np.eye(6)
        expected_weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - targets)
            + url_filter.L2_PENALTY * expected_weights,
        )
    rows, columns = features.nonzero()
    assert url_filter._fit_logistic_regression(
        rows, columns, features[rows, columns], targets, 6
    ) == pytest.approx(expected_weights, abs=1e-4)


def test_longest_matching_rule_takes_precedence(spark, neutral):
    expected = {
        "https://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net?x=/en/": ("example.net", "", None, ALLOW),
        "a://Éa.planet/x://b.net/\ny#z": ("Éa.planet", "/x://b.net/\ny", None, ALLOW),
        "ftp://tie.test": ("tie.test", "", "tie.test", BLOCK),
        f"http://net/{'x' * 200_000}": ("net", f"/{'x' * 200_000}", "net/", BLOCK),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame(
        [(url, "old", 1) for url in expected] * 2, "url string, host string, extra int"
    )
    classified_rows = classify_urls(pages, neutral, RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert [(row.extra, row.block_probability) for row in classified_rows] == [
        (1, 0.5)
    ] * 2 * len(expected)


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    rng = random.Random(9)

    def make_labelled_url(blocked: bool) -> tuple[str, bool]:
        topics = [
            rng.choice(("news", "garden", "wiki", "recipes", "library"))
            for _ in range(2)
        ]
        if blocked:
            topics[rng.randrange(2)] = rng.choice(("casino", "pills", "betting"))
        host_prefix = "".join(rng.choices("abcdefghijklmnop", k=5))
        return (
            f"https://{host_prefix}{topics[0]}.example.org/{topics[1]}/{rng.randrange(999)}",
            blocked,
        )

    training, held_out = (
        spark.createDataFrame(
            [make_labelled_url(n % 3 == 0) for n in range(300)], LABELLED_URL_SCHEMA
        )
        for _ in range(2)
    )
    classified_rows = classify_urls(
        held_out, train_url_model(training, sample_rows=200)
    ).collect()
    assert sum(
        (row.verdict == BLOCK) == row.blocked for row in classified_rows
    ) >= 0.98 * len(classified_rows)


def test_empty_input_returns_no_verdicts(spark, neutral):
    assert (
        classify_urls(spark.createDataFrame([], "url string"), neutral, RULES).collect()
        == []
    )
