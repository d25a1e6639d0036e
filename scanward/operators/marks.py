"""Examined marks: requests to set or clear a prediction's examined flag.

Marks apply in order of `marked_at`, then `mark_id`, regardless of late or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from scanward.functions.clock import is_object_id
from scanward.operators.ordering import scan_in_order
from scanward.operators.skew import find_hot_keys, salted_join


def has_valid_id() -> Column:
    return is_object_id(col("prediction_id"))


def sortable_mark() -> Column:
    """Return the mark as a struct that sorts by event time, so that the maximum is the latest mark."""
    return struct("marked_at", "mark_id", "examined")


def examined_time(mark: Column) -> Column:
    return when(mark["examined"], mark["marked_at"])


def with_marks_applied(predictions: DataFrame, marks: DataFrame) -> DataFrame:
    """Apply each prediction's latest mark and add its number of distinct marks as `mark_count`."""
    latest_marks = (
        marks.filter(has_valid_id())
        .groupBy("prediction_id")
        .agg(
            F.max(sortable_mark()).alias("_mark"),
            count_distinct("mark_id").alias("mark_count"),
        )
    )
    mark = col("_mark")
    updated_columns = {
        "examined": coalesce(mark["examined"], col("examined"), lit(False)),
        "examined_at": when(mark.isNull(), col("examined_at")).otherwise(
            examined_time(mark)
        ),
        "mark_count": coalesce("mark_count", lit(0)),
    }
    return (
        predictions.join(latest_marks, "prediction_id", "left")
        .withColumns(updated_columns)
        .drop("_mark")
    )


def get_state_changes(predictions: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each prediction's latest mark if it changes the state, with the `patient_id` and the new `examined_at`.

    If `predictions` has a `last_mark` column, marks older than that are ignored.
    """
    mark = col("mark")
    latest_marks = (
        marks.filter(has_valid_id())
        .groupBy("prediction_id")
        .agg(F.max(sortable_mark()).alias("mark"))
    )
    new_examined_at = examined_time(mark).alias("examined_at")
    is_changed = struct("mark.examined", new_examined_at) != struct(
        "examined", "examined_at"
    )
    if "last_mark" in predictions.columns:
        is_changed &= mark == greatest(mark, "last_mark")
    changed = predictions.join(latest_marks, "prediction_id").filter(is_changed)
    return changed.select("prediction_id", "patient_id", "mark.*", new_examined_at)


def get_rejected_marks(predictions: DataFrame, marks: DataFrame) -> DataFrame:
    """Return marks that match no prediction, with a `reason` of 'invalid_id' or 'not_found'."""
    valid_ids = predictions.select("prediction_id").filter(has_valid_id())
    rejected = salted_join(
        marks.distinct(),
        valid_ids,
        "prediction_id",
        spread_by="mark_id",
        how="left_anti",
        hot=find_hot_keys(marks, "prediction_id"),
    )
    reason = when(has_valid_id(), "not_found").otherwise("invalid_id")
    return rejected.select(*marks.columns, reason.alias("reason"))


def compute_mark_outcomes(predictions: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the previous examined flag for each mark, and whether the mark was rejected, a no-op or applied.

    Clearing an already cleared flag is a no-op, while setting an already set flag updates the examination time.
    """
    hot_keys = find_hot_keys(marks, "prediction_id")
    with_previous = scan_in_order(
        marks.distinct(),
        group=["prediction_id"],
        order=["marked_at", "mark_id"],
        previous={"marked_before": col("examined")},
        hot=hot_keys,
    )
    stored = predictions.filter(has_valid_id()).select(
        "prediction_id", struct("examined").alias("stored")
    )
    is_found = col("stored").isNotNull()
    previous_examined = when(is_found, coalesce("marked_before", "stored.examined"))
    outcome = (
        when(~has_valid_id(), "invalid_id")
        .when(~is_found, "not_found")
        .when(~col("examined") & ~previous_examined, "unchanged")
        .otherwise("updated")
    )
    return salted_join(
        with_previous, stored, "prediction_id", spread_by="mark_id", hot=hot_keys
    ).select(
        "mark_id",
        "prediction_id",
        previous_examined.alias("previous_examined"),
        outcome.alias("outcome"),
    )
