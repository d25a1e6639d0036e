"""Plans for examined marks, the backlog and wait times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanward.jobs import upkeep
from scanward.learning import wait_model
from scanward.operators import backlog, marks
from scanward.sources.store import PREDICTIONS, Store
from scanward.sources.tables import read_table, write_table
from scanward.workspace import resolve_output_dir


def apply_examined_marks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the pending examined marks into the predictions and return each case's updated state.

    A new store in `output_dir` is seeded with the predictions in `data_dir`. An existing store only receives the marks.
    """
    store = Store(spark, resolve_output_dir(spark, output_dir))
    if not store.stored[PREDICTIONS].exists():
        store.start_with(
            PREDICTIONS,
            Store(spark, data_dir).export(PREDICTIONS).fillna({"examined": False}),
        )
    return upkeep.apply_marks(store, read_table(spark, data_dir, "examined_marks"))


def mark_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending mark updates its prediction, with the reason if it does not."""
    return marks.compute_mark_outcomes(*_read_predictions_and_marks(spark, data_dir))


def backlog_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Count the cases still open after applying the pending marks, by severity level and days waiting."""
    return backlog.compute_aging(
        *_read_predictions_and_marks(spark, data_dir), as_of=as_of
    )


def backlog_by_hour(
    spark: SparkSession, data_dir: str, *, start: datetime, hours: int = 24
) -> DataFrame:
    """Return hourly worklist arrivals, departures and backlog size."""
    return backlog.build_hourly_timeline(
        read_table(spark, data_dir, "predictions"), start, hours
    )


def time_to_examination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wait time statistics for examined cases, per severity level."""
    return backlog.summarize_examination_waits(
        read_table(spark, data_dir, "predictions")
    )


def predict_examination_wait(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime,
    output_dir: str | None = None
) -> DataFrame:
    """Fit and save `wait_model` on waits that ended before `cutoff`, then predict wait times for later cases."""
    predictions = read_table(spark, data_dir, "predictions")
    model = write_table(
        wait_model.fit_wait_model(predictions, cutoff),
        resolve_output_dir(spark, output_dir),
        "wait_model",
    )
    return wait_model.predict_waits(predictions, model, cutoff)


def _read_predictions_and_marks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "predictions"), read_table(
        spark, data_dir, "examined_marks"
    )
