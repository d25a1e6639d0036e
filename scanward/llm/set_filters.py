"""Lossless candidate filters for an exact Jaccard self-join, implemented as DataFrame operations.

Under a global token ordering, two similar sets must share a token in their prefixes (the prefix filter), and the
position of the first shared token bounds their overlap (the positional filter). See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (WWW 2008).

Ordering by ascending frequency keeps common tokens out of the prefixes, but counting every token would shuffle more
data than the corpus itself. The prefix filter is therefore applied in hash order first, which needs no counts and
prunes sets that are clearly dissimilar to all others. Exact frequencies are then computed over the remaining sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, floor, lit

from scanward.llm.staging import ScratchSpace

# For every this many tokens in a set, its hash-ordered prefix grows by one token and requires one more match.
# This prevents a single boilerplate sentence from making a long text a candidate.
TOKENS_PER_EXTRA_MATCH = 16

Size = TypeVar("Size", int, np.ndarray, Column)


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as a fraction to keep all bounds exact. Sizes may be scalars, arrays or columns."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, threshold: float) -> "Threshold":
        if not 0.01 <= threshold <= 1:
            raise ValueError(f"threshold must be between 0.01 and 1, got {threshold!r}")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def spare(self, size: Size) -> Size:
        """Return the maximum number of a set's tokens that can be missing from a similar set."""
        return _floor_divide(
            size * (self.denominator - self.numerator), self.denominator
        )

    def required_overlap(self, size: Size, other_size: Size) -> Size:
        return -_floor_divide(
            -self.numerator * (size + other_size), self.numerator + self.denominator
        )

    def reach(self, size: Size, position: Size) -> Size:
        """Return the maximum size of a similar set that shares none of this set's first `position` tokens."""
        return (
            _floor_divide(
                (size - position) * (self.numerator + self.denominator), self.numerator
            )
            - size
        )

    def screening_length(self, size: Size) -> Size:
        """Return the length of the hash-ordered prefix that `filter_candidate_sets` needs."""
        return self.spare(size) + _screening_matches(size)


def filter_candidate_sets(
    sets: DataFrame, threshold: Threshold, scratch: ScratchSpace
) -> DataFrame:
    """Filter `sets` (id, size, lowest, ...) to those similar to a set with another id, plus a few false positives."""
    matches = (
        _build_shared_postings(sets, "lowest", scratch)
        .groupBy("id")
        .agg(F.sum("weight").alias("matches"))
    )
    min_matches = _screening_matches(col("size") - threshold.spare(col("size")))
    matched_sets = scratch.join_rare_matches(sets, scratch.table(matches), "id")
    return matched_sets.filter(col("matches") >= min_matches).drop("matches")


def build_prefix_index(
    sets: DataFrame, threshold: Threshold, scratch: ScratchSpace
) -> DataFrame:
    """Build the prefix index of distinct `sets` (id, size, tokens, ...), ordering tokens by ascending frequency.

    Instead of `tokens`, each output row has one `token` with its `frequency`, `position` and `reach`. Tokens unique
    to one set sort first; they count towards positions but produce no rows. Two rows with the same token pass both
    the length filter and the positional filter if each row's `size` is at most the other's `reach`.
    """
    by_frequency_desc = Window.partitionBy("id").orderBy(
        desc("frequency"), desc("token")
    )
    suffix_length = F.sum("weight").over(
        by_frequency_desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size, position = col("size"), col("position")
    return (
        _build_shared_postings(sets, "tokens", scratch)
        .withColumn("remaining", suffix_length)
        .join(scratch.broadcast_if_small(sets.drop("tokens")), "id")
        .withColumn("position", size - col("remaining"))
        .filter(position <= threshold.spare(size))
        .withColumn("reach", threshold.reach(size, position))
        .drop("weight", "remaining")
    )


def _build_shared_postings(
    sets: DataFrame, tokens_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Return postings (token, id, frequency, weight) for the tokens that occur under more than one id.

    Most of these occur exactly twice, so the aggregation that counts them also yields both ids. All such tokens of
    the same pair of sets have the same frequency, so they are ranked consecutively and collapsed into the smallest
    token, with their count as `weight`.
    """
    postings = sets.select(explode(tokens_col).alias("token"), "id")
    aggregations = (
        count("*").alias("frequency"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
    )
    shared = scratch.table(
        postings.groupBy("token").agg(*aggregations).filter("low < high")
    )
    pair_postings = (
        shared.filter("frequency = 2")
        .groupBy("low", "high", "frequency")
        .agg(F.min("token").alias("token"), count("*").alias("weight"))
        .select(
            "token", explode(array("low", "high")).alias("id"), "frequency", "weight"
        )
    )
    frequent_postings = scratch.join_rare_matches(
        postings, shared.filter("frequency > 2").select("token", "frequency"), "token"
    )
    return pair_postings.unionByName(frequent_postings.withColumn("weight", lit(1)))


def _screening_matches(size: Size) -> Size:
    return 1 + _floor_divide(size, TOKENS_PER_EXTRA_MATCH)


def _floor_divide(dividend: Size, divisor: int) -> Size:
    return (
        floor(dividend / divisor)
        if isinstance(dividend, Column)
        else dividend // divisor
    )
