"""Approximate aggregations using mergeable sketches: one pass, fixed memory per group, and no shuffle of raw rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from scanward.arguments import require_between
from scanward.functions import clock, labels
from scanward.functions.priority import seconds_waiting
from scanward.functions.text import has_text
from scanward.operators.cases import case_level, is_open, get_timestamped_cases

# 2^14 retained hashes: exact up to 16,384 patients, and a standard error of 0.8 percent beyond.
_THETA_LOG_ENTRIES = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# A frequent-items sketch has an error of at most 3.5 / counters of all rows.
# This keeps the error below half of the 1 / `one_in` frequency threshold.
_COUNTERS_PER_SHARE = 10
_MERGE_FAN_IN = 256


def estimate_patients_per_disease(predictions: DataFrame) -> DataFrame:
    """Estimate distinct patients per disease for each clinic day and overall (period 'all').

    A theta sketch depends only on the set of patients, so duplicates and row order do not affect the estimate.
    """
    daily_sketches = (
        get_timestamped_cases(predictions)
        .filter(has_text(col("patient_id")))
        .select(
            "patient_id",
            clock.local_date(col("created_at")).alias("day"),
            explode(labels.distinct_diseases(col("findings"))).alias("disease"),
        )
        .groupBy("disease", "day")
        .agg(theta_sketch_agg("patient_id", _THETA_LOG_ENTRIES).alias("patients"))
    )
    estimate = theta_sketch_estimate(theta_union_agg("patients", _THETA_LOG_ENTRIES))
    return (
        daily_sketches.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("disease", "period")
        .agg(estimate.alias("patient_estimate"))
    )


def estimate_wait_percentiles(
    predictions: DataFrame,
    *,
    as_of: datetime | None = None,
    pcts: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the current wait time of open cases per severity level, without interpolation."""
    hours_waiting = (
        seconds_waiting(col("created_at"), clock.to_epoch_seconds(as_of)) / clock.HOUR
    )
    level_stats = (
        get_timestamped_cases(predictions)
        .filter(is_open())
        .groupBy(case_level().alias("severity_level"))
        .agg(
            lit(list(pcts)).alias("pct"),
            count("*").alias("open_cases"),
            percentile_approx(
                hours_waiting, [pct / 100 for pct in pcts], _RANK_ACCURACY
            ).alias("hours_waiting"),
        )
    )
    exploded = level_stats.select(
        "severity_level", "open_cases", inline(arrays_zip("pct", "hours_waiting"))
    )
    return exploded.select("severity_level", "pct", "open_cases", "hours_waiting")


def find_frequent_patients(predictions: DataFrame, *, one_in: int = 1000) -> DataFrame:
    """Find patient ids with at least 1 / `one_in` of the predictions, such as placeholders or ids from looping feeds.

    There are no false negatives, and counts are overestimated by less than half the threshold. Per-partition
    sketches are merged in two stages, so no single task has to read them all.
    """
    require_between("one_in", one_in, 1, 10_000)
    num_counters = _COUNTERS_PER_SHARE * one_in
    top_k = 2 * one_in
    merged_sketch = (
        predictions.filter(has_text(col("patient_id")))
        .select(
            "patient_id", floor(spark_partition_id() / _MERGE_FAN_IN).alias("merger")
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(patient_id, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so that empty partitions do not emit empty sketches, which Spark cannot merge.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total"),
        )
    )
    estimates = merged_sketch.select(
        expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"), "total"
    )
    frequent_patients = estimates.filter(col("count") * one_in >= col("total"))
    return frequent_patients.toDF("patient_id", "prediction_estimate", "total")
