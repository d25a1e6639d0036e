"""Streaming jobs that track case state from incoming predictions and examined marks."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scanward import schemas
from scanward.functions import clock, labels
from scanward.operators.cases import (
    as_cases,
    case_level,
    is_open,
    get_timestamped_cases,
)
from scanward.operators.changes import with_default_weight
from scanward.operators.marks import examined_time, has_valid_id, sortable_mark
from scanward.operators.narrowing import KeyFilter
from scanward.operators.patients import get_earliest_records
from scanward.operators.skew import salted_join, broadcast_or_salted_join
from scanward.sources.tables import get_table
from scanward.streaming.keyed import UpsertTable
from scanward.streaming.runner import (
    deduplicate_stream,
    start_stream,
    with_batch_cached,
)
from scanward.workspace import materialize_counting

DUE_AFTER_SECONDS = clock.DAY


class ExaminedState:
    """Upserts each prediction's examined flag into `examined_state` and routes malformed marks to `invalid_marks`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "prediction_id string, examined boolean, examined_at timestamp, last_mark_id bigint, "
            "mark_count bigint"
        )
        self.table = UpsertTable(
            spark, output_dir, "examined_state", schema, key=["prediction_id"]
        )
        self.invalid = get_table(
            spark, output_dir, "invalid_marks", schemas.EXAMINED_MARKS
        )

    def start(
        self, marks: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        @with_batch_cached
        def write_batch(batch_df: DataFrame, tag: str) -> None:
            batch_df = batch_df.select("prediction_id", "last", "last.*", "mark_count")
            self.invalid.append(
                batch_df.filter(~has_valid_id()).select(*marks.columns), tag
            )
            updates = batch_df.filter(has_valid_id()).select(
                "prediction_id",
                "examined",
                examined_time(col("last")).alias("examined_at"),
                col("mark_id").alias("last_mark_id"),
                "mark_count",
            )
            self.table.append(updates, tag)

        # Give each invalid mark its own group so that it is emitted intact and only once.
        invalid_mark_id = when(~has_valid_id(), col("mark_id")).alias("invalid_mark_id")
        state = (
            deduplicate_stream(marks)
            .groupBy("prediction_id", invalid_mark_id)
            .agg(F.max(sortable_mark()).alias("last"), count("*").alias("mark_count"))
        )
        return start_stream(
            state, write_batch, checkpoint_dir, mode="update", interval=interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class HighRiskAlerts:
    """Appends one alert per open case with a severe finding to `high_risk_alerts`, with patient contact details.

    When the input is a store's signed versions, a case also triggers an alert when it is rescored as severe or
    reopened. Cases examined before the stream processes them do not trigger alerts. State is a few values per severe
    case, and previous alerts are read only to deduplicate cases that become urgent again.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "prediction_id string, patient_id string, disease string, severity_level int, registered boolean, "
            "patient_name string, phone string"
        )
        self.table = get_table(spark, output_dir, "high_risk_alerts", schema)

    def start(
        self,
        predictions: DataFrame,
        read_patients: Callable[[], DataFrame],
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the alert query. `read_patients` is called per micro-batch to keep contact details current."""

        def write_alerts(batch_df: DataFrame, tag: str) -> None:
            urgent = batch_df.filter("is_urgent").select(
                "prediction_id", "times", "latest.*"
            )
            is_recurring = col("times") > 1
            severe_cases, counts = materialize_counting(
                urgent, cases=lit(True), returning=is_recurring
            )
            if not counts["cases"]:
                return
            if counts["returning"]:
                existing_alerts = KeyFilter(
                    severe_cases.filter(is_recurring), "prediction_id"
                ).narrow(self.table.read())
                severe_cases = severe_cases.join(
                    existing_alerts, "prediction_id", "left_anti"
                )
            patient_ids = severe_cases.select("patient_id").distinct()
            patients = broadcast_or_salted_join(
                read_patients(),
                patient_ids,
                "patient_id",
                spread_by="record_id",
                how="left_semi",
            )
            contacts = get_earliest_records(
                patients, "record_id", "patient_name", "phone"
            )
            alerts = salted_join(
                severe_cases, contacts, "patient_id", spread_by="prediction_id"
            )
            alerts = alerts.withColumn("registered", col("record_id").isNotNull())
            self.table.append(
                alerts.select(*schemas.column_names(self.table.schema)), tag
            )

        levels = col("findings.severity_level")
        worst = get(
            "findings", (array_position(levels, array_max(levels)) - 1).cast("int")
        )
        finding = labels.get_disease(worst).alias("disease"), labels.get_severity_level(
            worst
        ).alias("severity_level")
        is_addition = col("weight") > 0
        state = (
            as_cases(with_default_weight(predictions))
            .filter(is_open() & (array_max(levels) >= labels.SEVERE_LEVEL))
            .groupBy("prediction_id")
            .agg(
                (F.sum("weight") > 0).alias("is_urgent"),
                count_if(is_addition).alias("times"),
                F.max(
                    when(is_addition, struct("changed_at", "patient_id", *finding))
                ).alias("latest"),
            )
        )
        return start_stream(
            state, write_alerts, checkpoint_dir, mode="update", interval=interval
        )

    def read(self) -> DataFrame:
        return self.table.read()


class OverdueCases:
    """Tracks whether each severe open case was marked within a day and upserts its status into `case_deadlines`.

    A mark's `prediction_id` encodes the case's creation time, so marks can be checked against the deadline without a
    stream-stream join. The streams are unioned and aggregated instead, with two state values per case. When the input
    is a store's signed versions, cases that are no longer both severe and open are excluded from the results.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "prediction_id string, severity_level int, due_at timestamp, first_marked_at timestamp, "
            "status string"
        )
        self.table = UpsertTable(
            spark, output_dir, "case_deadlines", schema, key=["prediction_id"]
        )

    def start(
        self,
        predictions: DataFrame,
        marks: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        as_of: datetime | None = None,
    ) -> StreamingQuery:
        created_at = clock.creation_time(col("prediction_id"))
        due_at = timestamp_seconds(unix_seconds(created_at) + DUE_AFTER_SECONDS)

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            cases = batch_df.filter(col("severity_level").isNotNull())
            cases = cases.select(
                "prediction_id",
                "severity_level",
                due_at.alias("due_at"),
                "first_marked_at",
            )
            self.table.append(_with_status(cases, as_of), tag)

        severe_cases = get_timestamped_cases(with_default_weight(predictions)).filter(
            is_open() & (case_level() >= labels.SEVERE_LEVEL)
        )
        on_time_marks = marks.filter(
            col("examined") & col("marked_at").between(created_at, due_at)
        )
        state = (
            severe_cases.select(
                "prediction_id", (col("weight") * col("top_level")).alias("level")
            )
            .unionByName(
                on_time_marks.select("prediction_id", "marked_at"),
                allowMissingColumns=True,
            )
            .groupBy("prediction_id")
            .agg(
                F.sum("level").cast("int").alias("severity_level"),
                F.min("marked_at").alias("first_marked_at"),
            )
        )
        return start_stream(
            state, write_batch, checkpoint_dir, mode="update", interval=interval
        )

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return cases with their status recomputed at `as_of`, as a case can become overdue without new input."""
        return _with_status(self.table.read().filter("severity_level > 0"), as_of)


def _with_status(cases: DataFrame, as_of: datetime | None) -> DataFrame:
    status = (
        when(col("first_marked_at").isNotNull(), "in_time")
        .when(
            col("due_at") < clock.timestamp_literal(clock.to_epoch_seconds(as_of)),
            "overdue",
        )
        .otherwise("pending")
    )
    return cases.withColumn("status", status)
