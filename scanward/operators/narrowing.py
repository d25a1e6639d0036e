"""Filter a large table by key while scanning and shuffling as little data as possible."""

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, count, xxhash64

from scanward.functions.paths import parent_folder
from scanward.functions.ranges import merge_ranges, in_ranges
from scanward.operators.bloom import BloomFilter

# Limits on the keys or folders in the Parquet pushdown filter, and on the 8-byte hashes to broadcast, respectively.
MOST_LISTED_KEYS = 20_000
MAX_HASHED_KEYS = 250_000
# Larger key sets are broadcast as a Bloom filter, which is built on the executors and takes two bytes per key.
MAX_BROADCAST_KEYS = 32_000_000
_KEYS_PER_BLOOM_WORD = 4
# If at least this fraction of the rows is requested, keeping the extra rows costs less than shuffling the whole table.
_SKIP_FILTER_RATIO = 0.75


class KeyFilter:
    """A filter on the string values in column `key` of `wanted`.

    `wanted` is evaluated several times. `count` includes duplicate keys.
    """

    def __init__(self, wanted: DataFrame, key: str):
        self._key = key
        self._keys = wanted.select(key).dropna()
        self.count, min_key, max_key = self._keys.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        if self.count <= MOST_LISTED_KEYS:
            ranges = [
                (value, value)
                for value in self._keys.toArrow()[key].unique().to_pylist()
            ]
        else:
            folder_ranges = self._keys.groupBy(
                parent_folder(col(key)).alias("folder")
            ).agg(F.min(key), F.max(key))
            ranges = folder_ranges.drop("folder").limit(MOST_LISTED_KEYS + 1).collect()
        ranges = ranges if len(ranges) <= MOST_LISTED_KEYS else [(min_key, max_key)]
        # A shorter common prefix means a greater distance between two keys.
        self._ranges = merge_ranges(
            ranges, lambda low, high: -len(os.path.commonprefix([low, high]))
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Return all rows that match the keys, possibly with false positives.

        Images are stored in path order and predictions arrive in id order, so Parquet predicate pushdown skips data
        outside the key ranges.
        """
        df = df.filter(in_ranges(col(self._key), self._ranges))
        if MAX_HASHED_KEYS < self.count <= MAX_BROADCAST_KEYS:
            return BloomFilter(
                self._keys,
                f"xxhash64(`{self._key}`)",
                self.count // _KEYS_PER_BLOOM_WORD,
            ).screen(df)
        if self.count <= MAX_BROADCAST_KEYS:
            hashes = self._keys.select(xxhash64(self._key).alias("_wanted"))
            return df.join(
                broadcast(hashes), xxhash64(self._key) == col("_wanted"), "left_semi"
            )
        if (
            self._keys.agg(approx_count_distinct(self._key)).first()[0]
            >= _SKIP_FILTER_RATIO * df.count()
        ):
            return df
        return df.join(self._keys.distinct(), self._key, "left_semi")
