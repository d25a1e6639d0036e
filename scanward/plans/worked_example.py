"""A worked example: plans that take a time, name or page argument, configured for January 2024.

The plans default to the current time and the first, unfiltered page. Their DuckDB queries use the arguments set here.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from scanward.plans import (
    examinations,
    images,
    patients,
    predictions,
    statistics,
    store,
    streams,
    worklist,
)

PERIOD_START = datetime(2024, 1, 1, tzinfo=UTC)
MID_MONTH = datetime(2024, 1, 16, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 21, tzinfo=UTC)
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
SECOND_WEEK = {"start_day": "2024-01-08", "end_day": "2024-01-14"}
WALK_IN_PATIENT_ID = "P00000000000"
IMAGE_NAMES = (
    "00000001_000.png",
    "00000043_003.png",
    "00000067_006.png",
    "00000094_008.png",
    "00000094_008.PNG",
)


def priority_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.priority_worklist(spark, data_dir, as_of=AS_OF)


def priority_worklist_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.priority_worklist_by_dates(
        spark, data_dir, as_of=AS_OF, direction="asc", **SECOND_WEEK
    )


def priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.priority_summary(spark, data_dir, **SECOND_WEEK)


def severity_level_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.severity_level_pages(spark, data_dir, as_of=AS_OF)


def worklist_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.worklist_full_ranking(spark, data_dir, as_of=AS_OF)


def patient_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.patient_worklist(spark, data_dir, as_of=AS_OF)


def worklist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.worklist_snapshots(
        spark, data_dir, first_day="2024-01-02", last_day="2024-01-31"
    )


def overtaken_severe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return worklist.overtaken_severe_cases(spark, data_dir, as_of=AS_OF)


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.overall_statistics(spark, data_dir, as_of=AS_OF)


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.approx_wait_percentiles(spark, data_dir, as_of=AS_OF)


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.recent_predictions(spark, data_dir, skip=10)


def patient_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.patient_predictions(
        spark, data_dir, patient_id=WALK_IN_PATIENT_ID
    )


def search_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.search_by_name(spark, data_dir, pattern="zưởn b|flệ")


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.patient_directory(spark, data_dir, pattern="đrạm")


def patient_profile_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.patient_profile_page(spark, data_dir, patient_id=WALK_IN_PATIENT_ID)


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return examinations.backlog_aging(spark, data_dir, as_of=AS_OF)


def backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return examinations.backlog_by_hour(spark, data_dir, start=PERIOD_START, hours=720)


def predict_examination_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return examinations.predict_examination_wait(
        spark, data_dir, cutoff=TRAINING_CUTOFF
    )


def named_image_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.named_image_lookup(spark, data_dir, names=IMAGE_NAMES)


def triage_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.triage_cycle(spark, data_dir, as_of=AS_OF)


def store_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.store_as_of(spark, data_dir, as_of=MID_MONTH)


def store_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.store_net_changes(spark, data_dir, since=MID_MONTH, until=AS_OF)


def live_store_monitor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    return streams.live_store_monitor(
        spark, data_dir, as_of=AS_OF, output_dir=output_dir, interval=None
    )


def stream_dashboard_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    return streams.stream_dashboard_stats(
        spark, data_dir, as_of=AS_OF, output_dir=output_dir, interval=None
    )


def stream_live_worklist(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    return streams.stream_live_worklist(
        spark, data_dir, as_of=AS_OF, output_dir=output_dir
    )


def stream_overdue_cases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    return streams.stream_overdue_cases(
        spark, data_dir, as_of=AS_OF, output_dir=output_dir
    )
