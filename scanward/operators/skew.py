"""Joins for skewed data, where a few hot keys, such as the walk-in patient id, account for much of a table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here one
side is nearly always an aggregate, so hot keys are detected and salted explicitly.
"""

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from scanward.operators.bounded import fits_broadcast, materialize_with_size
from scanward.session import SHUFFLE_PARTITIONS

SAMPLE_FRACTION = 0.02
MIN_SAMPLE_COUNT = 10
SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the values of `column` that would overload a task, with the number of salt buckets for each.

    This only affects partitioning. Results are the same regardless of which keys are listed.
    """

    column: str
    pieces_by_hash: dict[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)
        return expr(f"xxhash64(`{self.column}`) IN ({hashes})") if self else lit(False)

    def pieces(self) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}L"
            for key_hash, num_buckets in self.pieces_by_hash.items()
        )
        return when(
            self.is_hot(), expr(f"map({entries})")[xxhash64(self.column)]
        ).otherwise(1)


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Sample `column` to detect keys, including null, that would fill much of a shuffle partition.

    A key is hot if it has more than 1 / `num_splits` of the sampled rows, so fewer than `num_splits` keys can be hot.
    """
    num_splits = SPLITS_PER_PARTITION * _get_shuffle_partitions(df)
    top_keys = (
        df.select(xxhash64(column).alias("key_hash"))
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") >= MIN_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(num_splits + 1)
    )
    key_counts = dict(top_keys.collect())
    total = key_counts.pop(None, 0)
    return HotKeys(
        column,
        {
            key: math.ceil(count * num_splits / total)
            for key, count in key_counts.items()
            if count * num_splits > total
        },
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    *,
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
    heavy: bool = False,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per key; `how` is left, inner, left_semi or left_anti.

    Fact rows with a hot key are salted with a hash of their id column `spread_by`, which is deterministic across
    task retries. Only the dimension rows of hot keys are replicated. Pass `hot` when the keys can be
    read more cheaply than by computing `facts`, and set `heavy` when dimension rows contain whole files.
    """
    hot = find_hot_keys(facts, on) if hot is None else hot
    if not hot:
        return facts.join(dimension, on, how)
    if not heavy:
        salted = facts.withColumn("_salt", pmod(xxhash64(spread_by), hot.pieces()))
        replicated = dimension.withColumn(
            "_salt", explode(sequence(lit(0), hot.pieces() - 1))
        )
        return salted.join(replicated, [on, "_salt"], how).drop("_salt")

    # The fact side is small, so Spark would broadcast it or coalesce its partitions, and hash partitioning
    # may colocate a key's few salt buckets. Assign the buckets to consecutive partition ids instead.
    num_partitions = _get_shuffle_partitions(facts)
    num_buckets = least(hot.pieces(), lit(num_partitions))

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        partition_id = pmod(F.hash(on) + col("_task"), lit(num_partitions)).cast("int")
        return (
            df.withColumn("_task", salt)
            .withColumn("_task", partition_id)
            .repartitionById(num_partitions, "_task")
        )

    partitioned_facts = repartition_by_salt(
        facts, pmod(xxhash64(spread_by), num_buckets)
    ).hint("merge")
    return partitioned_facts.join(
        repartition_by_salt(dimension, explode(sequence(lit(0), num_buckets - 1))),
        [on, "_task"],
        how,
    ).drop("_task")


def broadcast_or_salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Use a broadcast join if `dimension` is small enough, and fall back to `salted_join` otherwise.

    Intended for dimensions that are usually small but whose size the planner cannot estimate, such as search
    results. The dimension is materialized and measured first. Broadcasting it avoids shuffling `facts`.
    """
    dimension, size = materialize_with_size(dimension)
    if fits_broadcast(size):
        return facts.join(broadcast(dimension), on, how)
    return salted_join(facts, dimension, on, spread_by=spread_by, how=how)


def anti_join_groups(groups: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Return the rows of `groups`, an aggregate keyed by `on`, that have no matching key in `other`.

    Uses a left outer join because Catalyst may push an anti join below the aggregation, onto the skewed rows.
    """
    other_keys = other.select(on).distinct().withColumn("_present", lit(True))
    return (
        groups.join(other_keys, on, "left").filter("_present IS NULL").drop("_present")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
