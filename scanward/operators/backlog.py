"""Case backlog size and wait time metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from scanward.arguments import require_between
from scanward.functions import clock, labels
from scanward.functions.priority import seconds_waiting
from scanward.operators.cases import case_level, is_open, get_timestamped_cases
from scanward.operators.marks import with_marks_applied
from scanward.operators.ordering import scan_in_order

MAX_TIMELINE_HOURS = 100_000
_MICROS_PER_HOUR = clock.HOUR * 1e6


def hours_until_examined() -> Column:
    """Return the hours from creation to examination, or null if the case is open or either timestamp is missing."""
    return when(
        ~is_open(),
        (unix_micros("examined_at") - unix_micros("created_at")) / _MICROS_PER_HOUR,
    )


def compute_aging(
    predictions: DataFrame, marks: DataFrame, *, as_of: datetime | None = None
) -> DataFrame:
    """Count open cases by severity level and whole days waiting, after applying pending marks."""
    days = floor(
        seconds_waiting(col("created_at"), clock.to_epoch_seconds(as_of)) / clock.DAY
    )
    cases = get_timestamped_cases(predictions).select(
        "prediction_id",
        "examined",
        "examined_at",
        case_level().alias("severity_level"),
        days.cast("int").alias("days_waiting"),
    )
    return (
        with_marks_applied(cases, marks)
        .filter(is_open())
        .groupBy("severity_level", "days_waiting")
        .agg(
            count("*").alias("open_cases"),
            F.min("prediction_id").alias("oldest_prediction_id"),
        )
    )


def build_hourly_timeline(
    predictions: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Return hourly arrivals, departures and backlog size for `hours` hours from `start`.

    Each case contributes one arrival and at most one departure, so the running sum only needs one row per hour.
    """
    require_between("hours", hours, 1, MAX_TIMELINE_HOURS)
    start_epoch = clock.to_epoch_seconds(start)

    def build_event(event_time: Column, delta: int) -> Column:
        """Build a backlog change event. Events before `start` go into hour -1, which forms the opening balance."""
        hour_index = greatest(
            clock.period_index(event_time, clock.HOUR, -start_epoch), lit(-1)
        )
        return struct(hour_index.alias("hour_no"), lit(delta).alias("step"))

    arrival = build_event(col("created_at"), 1)
    departure = when(~is_open(), build_event(greatest("created_at", "examined_at"), -1))
    events = get_timestamped_cases(predictions).select(
        inline(array(arrival, departure)),
        (case_level() >= labels.SEVERE_LEVEL).alias("severe"),
    )
    hour_spine = predictions.sparkSession.range(hours, numPartitions=1).select(
        col("id").alias("hour_no"), lit(0).alias("step"), lit(False).alias("severe")
    )
    delta = col("step")
    hourly_counts = (
        events.filter(col("hour_no") < hours)
        .unionByName(hour_spine)
        .groupBy("hour_no")
        .agg(
            count_if(delta > 0).alias("arrived"),
            count_if(delta < 0).alias("departed"),
            F.sum(when(col("severe"), delta).otherwise(0)).alias("severe_change"),
        )
    )
    cumulative_window = Window.orderBy("hour_no")
    balances = hourly_counts.select(
        timestamp_seconds(col("hour_no") * clock.HOUR + start_epoch).alias(
            "hour_start"
        ),
        "arrived",
        "departed",
        F.sum(col("arrived") - col("departed"))
        .over(cumulative_window)
        .alias("waiting"),
        F.sum("severe_change").over(cumulative_window).alias("severe_waiting"),
    )
    return balances.filter(col("hour_start") >= clock.timestamp_literal(start_epoch))


def summarize_examination_waits(predictions: DataFrame) -> DataFrame:
    """Return the mean, exact median, exact 90th percentile and maximum examination wait per severity level.

    Spark's exact `percentile` holds all of a level's values in one task, so they are ranked across partitions instead.
    """
    hours, case_count = col("hours"), col("cases")
    wait_counts = (
        get_timestamped_cases(predictions)
        .select(
            case_level().alias("severity_level"), hours_until_examined().alias("hours")
        )
        .filter(hours >= 0)
        .groupBy("severity_level", "hours")
        .agg(count("*").alias("cases"))
    )
    ranked = scan_in_order(
        wait_counts,
        group=["severity_level"],
        order=["hours"],
        running={"place": case_count},
        totals={"total": case_count},
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("place") * 100 >= col("total") * pct, hours))

    return ranked.groupBy("severity_level").agg(
        F.sum(case_count).alias("case_count"),
        (F.sum(hours * case_count) / F.sum(case_count)).alias("mean_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
        F.max(hours).alias("max_hours"),
    )
