"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally. Input columns with these names must pass through unchanged.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "size",
    "tokens",
    "first",
    "count",
    "kept",
    "leaking",
    "copies",
    "planned",
    "repeated_lines",
)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        *[f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS],
        "1 AS `dotted.name`",
    )


def words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `original` with `num_edits` random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + 1] = rng.choice(
            [words(rng, 1), [edited[position], *words(rng, 1)], []]
        )
    return edited


def shingle_set(tokens: list, width: int) -> frozenset:
    num_windows = max(len(tokens) - width + 1, 1) if tokens else 0
    return frozenset(
        tuple(tokens[start : start + width]) for start in range(num_windows)
    )


def are_similar(left: frozenset, right: frozenset, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )
