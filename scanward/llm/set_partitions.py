"""A lossless filter for sets whose rarest tokens are still common, such as texts made of boilerplate sentences.

If two sets differ in at most `d` tokens and all tokens are hash-partitioned into more than `d / 2` parts, then by the
pigeonhole principle some part differs by at most one token. The two sets match on that part, either exactly or after
deleting one token. A part holds about eight tokens at a threshold of 0.8, so it is far more selective than any one of
them. See Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    explode,
    floor,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from scanward.llm.set_filters import Threshold

# Part counts are rounded up to powers of this factor so that sets of similar size are partitioned the same way.
PART_COUNT_GROWTH_FACTOR = 1.2


def can_partition(threshold: Threshold) -> bool:
    """Return whether the threshold exceeds 0.5. At or below that, parts hold too few tokens to be selective."""
    return 2 * threshold.numerator > threshold.denominator


def build_probe_keys(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build the join keys that `sets` (id, size, tokens) use to probe the index from `build_index_keys`."""
    parts = _hash_parts(
        sets.withColumn("level", _partition_level(col("size"), threshold))
    )
    # Parts that only match after a deletion on each side differ by two, so deletion variants probe whole parts only.
    target_is_whole = when(col("is_whole"), lit([True, False])).otherwise(lit([True]))
    return _keys(
        parts.withColumn("wants_whole", explode(target_is_whole)), "wants_whole"
    )


def build_index_keys(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build the index keys of `sets` (id, size, tokens) at every partition level that a similar set could use."""
    size = col("size")
    min_size = size - threshold.spare(size)
    max_size = threshold.reach(size, 0)
    levels = sequence(
        _partition_level(min_size, threshold), _partition_level(max_size, threshold)
    )
    return _keys(_hash_parts(sets.withColumn("level", explode(levels))), "is_whole")


def find_candidate_pairs(
    probes: DataFrame, index: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the candidate pairs (id, other_id) that share enough keys to be similar.

    A part with no matching key adds at least two tokens to the symmetric difference. Each matching key reduces that
    lower bound by one, or by two if both parts are whole.
    """
    others = index.toDF("other_id", "other_size", "other_is_whole", "key")
    match_weight = F.sum(
        when(col("is_whole") & col("other_is_whole"), 2).otherwise(1)
    ).alias("spared")
    pairs = (
        probes.join(others, "key")
        .filter("id != other_id")
        .groupBy("id", "size", "other_id", "other_size")
    )
    size = col("size")
    other_size = col("other_size")
    min_difference = 2 * _part_count(_partition_level(size, threshold)) - col("spared")
    max_difference = (
        size + other_size - 2 * threshold.required_overlap(size, other_size)
    )
    return (
        pairs.agg(match_weight)
        .filter(min_difference <= max_difference)
        .select("id", "other_id")
    )


def _partition_level(size: Column, threshold: Threshold) -> Column:
    max_difference = threshold.reach(size, 0) - size
    return ceil(log(PART_COUNT_GROWTH_FACTOR, floor(max_difference / 2) + 1))


def _part_count(level: Column) -> Column:
    return ceil(F.pow(PART_COUNT_GROWTH_FACTOR, level))


def _hash_parts(sets: DataFrame) -> DataFrame:
    """Compute a `content` hash for each whole part, including empty ones, and each single-token deletion variant."""
    sets = sets.withColumn("parts", _part_count(col("level")))
    tokens = sets.withColumn("token", explode("tokens")).withColumn(
        "token", xxhash64("token")
    )
    deletions = tokens.selectExpr(
        "id",
        "size",
        "level",
        "pmod(token, parts) AS part",
        "token",
        "false AS is_whole",
    )
    whole_parts = sets.selectExpr(
        "id", "size", "level", "explode(sequence(0, parts - 1))", "0L", "true"
    )
    part_hash = bit_xor("token").over(Window.partitionBy("id", "level", "part"))
    return deletions.union(whole_parts).withColumn(
        "content", part_hash.bitwiseXOR(col("token"))
    )


def _keys(parts: DataFrame, whole_flag_col: str) -> DataFrame:
    return parts.select(
        "id",
        "size",
        "is_whole",
        xxhash64("level", "part", "content", whole_flag_col).alias("key"),
    )
