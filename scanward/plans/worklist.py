"""Worklist plans that prioritize cases for examination."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanward.operators import worklist
from scanward.sources.tables import read_table


def priority_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    direction: str = "desc",
    limit: int = 100,
) -> DataFrame:
    """Return the most urgent cases by severity and waiting time, with examined cases last."""
    predictions = read_table(spark, data_dir, "predictions")
    return worklist.worklist(
        predictions, as_of=as_of, direction=direction, limit=limit
    ).drop("created_at")


def priority_worklist_by_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    start_day: str | None = None,
    end_day: str | None = None,
    direction: str = "desc",
    limit: int = 100,
) -> DataFrame:
    """Return the worklist for a date range in the clinic's time zone. Both bounds are optional."""
    return worklist.worklist(
        read_table(spark, data_dir, "predictions"),
        as_of=as_of,
        start_day=start_day,
        end_day=end_day,
        direction=direction,
        limit=limit,
    ).select(
        "row_no",
        "prediction_id",
        "created_at",
        "severity_level",
        "priority_score",
        "examined",
    )


def priority_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: str | None = None,
    end_day: str | None = None,
    direction: str = "desc",
) -> DataFrame:
    """Return the case distribution across the five severity levels for a date range in the clinic's time zone."""
    predictions = read_table(spark, data_dir, "predictions")
    return worklist.severity_summary(
        predictions, start_day=start_day, end_day=end_day, direction=direction
    )


def severity_level_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    level: int | None = None,
    limit: int = 50,
    skip: int = 0,
) -> DataFrame:
    """Return a worklist page and the total case count for each severity level, or only for `level` if given."""
    predictions = read_table(spark, data_dir, "predictions")
    return worklist.level_pages(
        predictions, as_of=as_of, level=level, limit=limit, skip=skip
    )


def worklist_full_ranking(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return the waiting time, priority score and worklist rank of every case."""
    return worklist.full_ranking(
        read_table(spark, data_dir, "predictions"), as_of=as_of
    )


def patient_worklist(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return a call list with each waiting patient's most urgent case and phone number."""
    predictions = read_table(spark, data_dir, "predictions")
    return worklist.call_list(
        predictions, read_table(spark, data_dir, "patients"), as_of=as_of
    )


def worklist_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str,
    last_day: str,
    limit: int = 100,
) -> DataFrame:
    """Return a worklist snapshot as of each midnight in the date range, for audits and handovers."""
    return worklist.midnight_snapshots(
        read_table(spark, data_dir, "predictions"), first_day, last_day, limit
    )


def overtaken_severe_cases(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Return severe open cases that rank below milder cases only because those have waited longer."""
    return worklist.overtaken_severe_cases(
        read_table(spark, data_dir, "predictions"), as_of=as_of
    )
