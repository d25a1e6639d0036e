"""URL filtering with explicit allow/block rules, falling back to logistic regression on hashed character n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    lower,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from scanward.arguments import require_between, require_one_of, require_probability
from scanward.llm.expressions import null_to_empty
from scanward.llm.sequences import Sequences, decode_texts, map_texts

ALLOW, BLOCK = "allow", "block"
BUCKET_BITS = 16
GRAM_WIDTHS = (3, 4, 5)
ITERATIONS = 150
LEARNING_RATE = 0.5
L2_PENALTY = 0.02

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\slang\s*=\s*["']?([a-z]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        require_one_of("verdict", self.verdict, (ALLOW, BLOCK))

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for hashed host and path n-grams."""

    host_weights: np.ndarray
    path_weights: np.ndarray
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        margin = (
            _margin(host, self.host_weights)
            + _margin(path, self.path_weights)
            + self.bias
        )
        return 1 / (1 + exp(-margin))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to a `/`, `?` or `#`, and lowercase A-Z. Empty if there is no `://`."""
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def label_by_language(pages: DataFrame, allowed_languages: Sequence[str]) -> DataFrame:
    """Build (url, blocked) training labels from `pages` (url, html), for learning which URLs are not worth fetching.

    A page is blocked if its declared language is not in `allowed_languages`. If it declares none, its label is null.
    """
    language = lower(regexp_extract("html", _HTML_LANG_PATTERN, 1))
    return pages.select(
        "url",
        when(language != "", ~language.isin(list(allowed_languages))).alias("blocked"),
    )


def train_url_model(training_df: DataFrame, *, sample_rows: int = 5_000) -> UrlModel:
    """Fit a model on up to `sample_rows` distinct, pseudo-randomly chosen rows of `training_df` (url, blocked boolean).

    Rows with a null URL or label are ignored. With no training rows, the model predicts 0.5 for every URL.
    """
    require_between("sample_rows", sample_rows, 1)
    sample = (
        training_df.dropna(subset=["url", "blocked"])
        .select(url_host("url").alias("host"), url_path("url").alias("path"), "blocked")
        .distinct()
        .orderBy(xxhash64("host", "path", "blocked"))
        .limit(sample_rows)
        .collect()
    )
    # Sparse design matrix in COO format: host buckets, then path buckets, then the intercept.
    num_buckets = 2**BUCKET_BITS
    entries = [
        (
            np.arange(len(sample)),
            np.full(len(sample), 2 * num_buckets),
            np.ones(len(sample)),
        )
    ]
    for offset, field in ((0, "host"), (num_buckets, "path")):
        features, scales = _extract_features([row[field] for row in sample])
        entries += [
            (ngrams.owners(), ngrams.symbols + offset, scales[ngrams.owners()])
            for ngrams in features
        ]
    rows, columns, values = map(np.concatenate, zip(*entries))
    weights = _fit_logistic_regression(
        rows,
        columns,
        values,
        np.array([row.blocked for row in sample], float),
        2 * num_buckets + 1,
    )
    return UrlModel(weights[:num_buckets], weights[num_buckets:-1], float(weights[-1]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` to every row of `pages` (url).

    The matching rule with the longest name takes precedence, and block rules win ties. If no rule matches,
    `rule` is null and the URL is blocked if its probability exceeds `threshold`. A null URL or one without
    `://` has an empty host and path and falls back to the model. URLs are never truncated, duplicate rows
    are preserved, and empty input gives empty output. Existing columns with these five names are overwritten.
    """
    require_probability("threshold", threshold)
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in ranked
    ]
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    no_rule = lit(None).cast("string")
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn(
            "rule",
            coalesce(
                *[when(cond, rule.name) for cond, rule in zip(conditions, ranked)],
                no_rule,
            ),
        )
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn(
            "verdict",
            coalesce(
                *[when(cond, rule.verdict) for cond, rule in zip(conditions, ranked)],
                model_verdict,
            ),
        )
    )


def _extract_features(url_parts: list[str]) -> tuple[list[Sequences], np.ndarray]:
    """Return the hashed n-grams of hosts or paths for each n-gram size, and their length normalization factors."""
    characters = Sequences.of_characters([f"^{part}$" for part in url_parts])
    features = [characters.grams(width).buckets(BUCKET_BITS) for width in GRAM_WIDTHS]
    return features, 1 / np.sqrt(
        np.maximum(sum(ngrams.lengths() for ngrams in features), 1)
    )


def _margin(url_part: Column, weights: np.ndarray) -> Column:
    def compute_weighted_sums(batch: list[bytes]) -> pa.Array:
        features, scales = _extract_features(decode_texts(batch))
        return pa.array(scales * sum(ngrams.totals(weights) for ngrams in features))

    return map_texts(url_part, compute_weighted_sums, "double")


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    width: int,
) -> np.ndarray:
    """Minimize the L2-regularized log loss using AdaGrad."""
    weights = np.zeros(width)
    squared_gradients = np.ones(width)
    for _ in range(ITERATIONS):
        margins = np.bincount(rows, values * weights[columns], len(targets))
        errors = 0.5 + 0.5 * np.tanh(margins / 2) - targets
        gradient = (
            np.bincount(columns, values * errors[rows], width) + L2_PENALTY * weights
        )
        squared_gradients += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_gradients)
    return weights
