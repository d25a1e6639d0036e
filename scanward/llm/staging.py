"""Staging tables and join helpers for multi-pass operators."""

import math
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from scanward.operators.bloom import BloomFilter
from scanward.sources.filesystem import escape_glob
from scanward.workspace import scratch_folder

BROADCAST_BYTES = 32 * 1024 * 1024
BLOOM_WORDS = 2**19

_ENABLED_SPARK_CONFS = (
    # Clean up shuffle files as soon as the resulting table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    # Split skewed join partitions even if an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)
_ROW_OVERHEAD_BYTES = 64
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double")


class ScratchSpace(ExitStack):
    """A temporary directory of Parquet tables on shared cluster storage, deleted when the `with` block exits.

    The tables survive executor loss. Any result needed after the block must be checkpointed inside it.
    Two session configs that do not affect results are enabled for the duration of the block.

    The driver retains a broadcast until its next garbage collection. Operators that create many broadcasts can
    lower the broadcast join threshold with `broadcast_bytes`.
    """

    def __init__(self, spark: SparkSession, broadcast_bytes: float = math.inf):
        super().__init__()
        self._spark = spark
        self._broadcast_bytes = broadcast_bytes
        self._folder = self.enter_context(scratch_folder(spark))
        self._tables = 0
        for conf_key in _ENABLED_SPARK_CONFS:
            self.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a Parquet table and read it back.

        Joining two staged tables reshuffles both sides, which allows Spark to split skewed partitions.
        """
        self._tables += 1
        path = f"{self._folder}/table-{self._tables}"
        df.write.option("parquet.enable.dictionary", False).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def side(self, df: DataFrame) -> DataFrame:
        """Stage the smaller side of a join, with a broadcast hint if it fits and a sort-merge hint otherwise."""
        return self.broadcast_if_small(self.table(df))

    def broadcast_if_small(self, stored: DataFrame) -> DataFrame:
        return broadcast_if_small(stored, self._broadcast_bytes)

    def join_rare_matches(
        self, facts: DataFrame, stored: DataFrame, join_key: str
    ) -> DataFrame:
        return join_rare_matches(facts, stored, join_key, self._broadcast_bytes)


def broadcast_if_small(stored: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Add a broadcast hint to a table or checkpoint if its estimated size is within `BROADCAST_BYTES` and `max_bytes`.

    Larger inputs get a sort-merge hint. Spark estimates exploded rows at the size of their source arrays,
    so without a hint it may broadcast the other, larger side.
    """
    return (
        broadcast(stored)
        if _fits_broadcast(stored, max_bytes)
        else stored.hint("merge")
    )


def join_rare_matches(
    facts: DataFrame, stored: DataFrame, join_key: str, max_bytes: float = math.inf
) -> DataFrame:
    """Inner join on a 64-bit hash key, optimized for a large `facts` table with few matching rows.

    If `stored` is too large to broadcast, a Bloom filter of at most `BLOOM_WORDS` words is broadcast instead, and
    only the fact rows that pass it are shuffled.
    """
    if _fits_broadcast(stored, max_bytes):
        return facts.join(broadcast(stored), join_key)
    return (
        BloomFilter(stored, join_key, BLOOM_WORDS)
        .screen(facts)
        .join(stored.hint("merge"), join_key)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Return a null-safe composite join key that distinguishes documents with duplicate or null IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _fits_broadcast(stored: DataFrame, max_bytes: float) -> bool:
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(stored.columns))
    for name, dtype in stored.dtypes:
        if dtype not in _FIXED_WIDTH_TYPES:
            row_bytes += 2 * coalesce(
                octet_length(stored[name].cast("string")).cast("long"), lit(0)
            )
    return (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= min(
        BROADCAST_BYTES, max_bytes
    )
