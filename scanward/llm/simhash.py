"""Sliding-window SimHash fingerprints and an exact Hamming-radius join, implemented as DataFrame operations.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import functools
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
)

from scanward.llm.sliding import window_sums
from scanward.llm.staging import ScratchSpace

BITS = 64

_SIGN_BIT = -(2**63)


def estimate_hamming_radius(cosine: float, recall: float) -> int:
    """Return the smallest Hamming radius that achieves `recall` for feature set pairs with this cosine similarity."""
    flip_prob = math.acos(cosine) / math.pi
    distance_pmf = (
        math.comb(BITS, k) * flip_prob**k * (1 - flip_prob) ** (BITS - k)
        for k in range(BITS)
    )
    return sum(
        cumulative_prob < recall
        for cumulative_prob in itertools.accumulate(distance_pmf)
    )


def window_fingerprints(sequences: DataFrame, key: str, max_words: int) -> DataFrame:
    """Return (key, n_words, start, fingerprint) per window of `n_words` hashes in `sequences` (key, n_words, words).

    Each fingerprint bit is a majority vote over the window's distinct hashes. A sequence shorter than `n_words` forms
    a single window. Vote counters are packed into the bit fields of a long, each wide enough for `max_words` words.
    """
    field_width = next(bits for bits in (8, 16, 32) if max_words < 2 ** (bits - 1))
    low_bit_mask = sum(1 << bit for bit in range(0, BITS, field_width))

    def extract_field_bits(value: Column, offset: int) -> Column:
        return shiftrightunsigned(value, offset).bitwiseAND(low_bit_mask)

    def compute_majority_bits(bit: int) -> Column:
        # Bias each counter so that a majority carries into its top bit. Flipping the sign bit avoids an overflow.
        bias = (2 ** (field_width - 1) - 1 - shiftright("voters", 1)) * low_bit_mask
        biased_votes = bias.bitwiseXOR(_SIGN_BIT) + col(f"votes_{bit}")
        return shiftleft(
            extract_field_bits(biased_votes.bitwiseXOR(_SIGN_BIT), field_width - 1), bit
        )

    last_start = greatest(size("words") - col("n_words"), lit(0)).alias("last_start")
    occurrences = sequences.select(
        key, "n_words", last_start, col("n_words").alias("span"), "words"
    ).select(
        key, "n_words", "last_start", "span", posexplode("words").alias("at", "value")
    )
    votes = {
        f"votes_{bit}": extract_field_bits(col("value"), bit)
        for bit in range(field_width)
    }
    vote_counts = window_sums(
        occurrences, [key, "n_words", "last_start"], voters=lit(1), **votes
    )
    fingerprint = functools.reduce(
        lambda acc, bit: acc.bitwiseOR(compute_majority_bits(bit)),
        range(field_width),
        lit(0),
    )
    return vote_counts.filter("start <= last_start").select(
        key, "n_words", "start", fingerprint.alias("fingerprint")
    )


def hamming_join(
    probes: DataFrame,
    indexed: DataFrame,
    on: Sequence[str],
    radius: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join rows with equal `on` keys whose `fingerprint`s differ in at most `radius` bits, adding that `distance`.

    In any such pair, at least one block differs in at most `radius // blocks` bits. The smaller side, `indexed`, is
    therefore expanded to every block value within that distance, and probes are equi-joined on their unmodified
    blocks. A large radius uses shorter blocks, which keeps the index below 2,800 rows per fingerprint.
    """
    num_blocks = 4 if radius < 16 else 8
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // num_blocks + 1)
        for bits in itertools.combinations(range(BITS // num_blocks), num_flips)
    ]
    index = (
        _explode_blocks(indexed, num_blocks)
        .withColumn("flip", explode(expr(f"array({', '.join(map(str, flip_masks))})")))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .drop("flip")
        .withColumnRenamed("fingerprint", "indexed_fingerprint")
    )
    return (
        _explode_blocks(probes, num_blocks)
        .join(scratch.side(index), [*on, "block", "bits"])
        .withColumn(
            "distance",
            bit_count(col("fingerprint").bitwiseXOR(col("indexed_fingerprint"))),
        )
        .filter(col("distance") <= radius)
        .drop("block", "bits", "fingerprint", "indexed_fingerprint")
        .distinct()
    )


def _explode_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    width = BITS // num_blocks
    values = [
        shiftrightunsigned("fingerprint", block * width).bitwiseAND(2**width - 1)
        for block in range(num_blocks)
    ]
    return df.select(
        "*", posexplode(array(*values).cast("array<int>")).alias("block", "bits")
    )
