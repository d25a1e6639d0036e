"""Tensored MinHash LSH, which combines half-keys to build many hash tables from few MinHash values.

Standard banding computes new MinHash values for every table. Tensoring uses two small collections of *half-keys*, and
each pair of a left and a right half-key is the key of one table. Two collections of 24 half-keys with 4 values each
give 576 tables with 8 values each, from 192 MinHash values instead of 4,608. See Christiani, "Fast Locality-Sensitive
Hashing Frameworks for Approximate Near Neighbor Search" (2019).
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from scanward.llm.sequences import Sequences, mix64

# Half-keys are sized, up to the maximum, so that two sets at the threshold collide with about this probability.
HALF_MATCH_PROBABILITY = 0.4
MAX_MINHASHES_PER_HALF = 8


@dataclass(frozen=True)
class TensoredBands:
    """Two collections of `halves` half-keys, where each half-key is a hash of `minima` MinHash values."""

    minima: int
    halves: int

    @classmethod
    def for_recall(cls, similarity: float, miss_probability: float) -> "TensoredBands":
        """Return the smallest configuration that stays within `miss_probability` at the given Jaccard similarity."""
        if not 1e-12 <= miss_probability < 1:
            raise ValueError(
                f"miss_probability must be at least 1e-12 and below 1, got {miss_probability!r}"
            )
        valid_counts = [
            count
            for count in range(1, MAX_MINHASHES_PER_HALF + 1)
            if similarity**count >= HALF_MATCH_PROBABILITY
        ]
        candidates = (
            cls(max(valid_counts, default=1), num_halves)
            for num_halves in itertools.count(1)
        )
        return next(
            bands
            for bands in candidates
            if bands.miss_probability(similarity) <= miss_probability
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket, i.e. either collection has no matching half-key."""
        no_match_probability = (1 - similarity**self.minima) ** self.halves
        return no_match_probability * (2 - no_match_probability)

    def sketch(self, sets: Sequences) -> np.ndarray:
        """Return one row per set of hashes: left half-keys, then right half-keys. Rows for empty sets are undefined."""
        non_empty = sets.lengths() > 0
        # The elements are already hashed, so multiplying by an odd number is a sufficient permutation.
        hashes = sets.symbols.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(2 * self.halves * self.minima, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        offsets = sets.bounds[:-1][non_empty]
        minhashes = np.zeros((len(multipliers), len(non_empty)), np.uint64)
        minhashes[:, non_empty] = [
            np.minimum.reduceat(hashes * multiplier, offsets)
            for multiplier in multipliers
        ]

        keys = mix64(np.arange(2 * self.halves, dtype=np.uint64))[:, None]
        for minhash_block in np.split(minhashes, self.minima):
            keys = mix64(keys + minhash_block)
        return keys.T.view(np.int64)


def with_bucket_keys(sketches: DataFrame) -> DataFrame:
    """Explode the `left` and `right` arrays into one row per half-key pair and replace them with a `bucket` key."""
    pairs = sketches.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    return pairs.withColumn("bucket", xxhash64("left", "right")).drop("left", "right")
