"""Plans for querying, validating and updating the patient registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from scanward.jobs.registry import apply_requests
from scanward.operators import identity, patients, registry
from scanward.operators.skew import salted_join
from scanward.sources.tables import read_table
from scanward.workspace import resolve_output_dir


def patient_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = None,
    limit: int = 50,
    skip: int = 0
) -> DataFrame:
    """Return a page of patients with prediction counts, newest first, optionally filtered by name pattern."""
    page = patients.directory(
        *_read_patients_and_predictions(spark, data_dir),
        pattern=pattern,
        limit=limit,
        skip=skip
    )
    return page.select(
        "row_no",
        "record_id",
        "patient_id",
        "patient_name",
        "created_at",
        "total_predictions",
        "total",
    )


def store_totals(
    spark: SparkSession, data_dir: str, *, pattern: str | None = None
) -> DataFrame:
    """Count predictions, registry records and distinct patients; `pattern` filters the registry."""
    return patients.totals(*_read_patients_and_predictions(spark, data_dir), pattern)


def patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full prediction history of each registered patient, newest first."""
    return patients.build_histories(*_read_patients_and_predictions(spark, data_dir))


def patient_profile_page(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_id: str,
    limit: int = 200,
    skip: int = 0
) -> DataFrame:
    """Return one patient's record for the detail view, with a nested page of their predictions."""
    records, predictions = _read_patients_and_predictions(spark, data_dir)
    prediction_summaries = predictions.select(
        "prediction_id", "patient_id", "image_index", "predicted_label"
    )
    return patients.build_profile(
        records, prediction_summaries, patient_id, limit=limit, skip=skip
    )


def unregistered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients who have predictions but no registry record."""
    return patients.find_unregistered_patients(
        *_read_patients_and_predictions(spark, data_dir)
    )


def demographic_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose demographics differ from the registry, which may indicate a wrong patient ID."""
    return patients.find_demographic_mismatches(
        *_read_patients_and_predictions(spark, data_dir)
    )


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of people registered more than once, grouped by person."""
    return identity.build_identity_groups(
        *_read_patients_and_predictions(spark, data_dir)
    )


def patient_register(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply pending create requests and return the outcome of each."""
    return _apply_requests_of_kind(spark, data_dir, output_dir, registry.CREATE).select(
        "request_id", "patient_id", "outcome"
    )


def patient_delete(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply pending delete requests and return the deleted record and retained prediction count for each."""
    decisions = _apply_requests_of_kind(spark, data_dir, output_dir, registry.DELETE)
    prediction_counts = patients.count_predictions(
        read_table(spark, data_dir, "predictions")
    )
    return salted_join(
        decisions, prediction_counts, "patient_id", spread_by="request_id"
    ).select(
        "request_id",
        "patient_id",
        "record_id",
        (col("outcome") == registry.DELETED).cast("int").alias("deleted_count"),
        coalesce("total_predictions", lit(0)).alias("predictions_kept"),
    )


def patient_registry_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending requests in order and return the updated registry with each record's origin."""
    requests = read_table(spark, data_dir, "patient_requests")
    update = apply_requests(
        read_table(spark, data_dir, "patients"),
        requests,
        resolve_output_dir(spark, output_dir),
    )
    created_records = update.decisions.filter(
        col("outcome") == registry.CREATED
    ).select("record_id", "request_id")
    origin = coalesce(
        concat(lit("request:"), col("request_id").cast("string")), "record_id"
    )
    return update.patients.join(created_records, "record_id", "left").select(
        origin.alias("origin"),
        "patient_id",
        "patient_name",
        "patient_age",
        "patient_sex",
        "phone",
        "created_at",
    )


def _read_patients_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "patients"), read_table(
        spark, data_dir, "predictions"
    )


def _apply_requests_of_kind(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    """Apply requests of the given kind and return their decisions."""
    matches_kind = col("request_kind") == kind
    requests = read_table(spark, data_dir, "patient_requests").filter(matches_kind)
    update = apply_requests(
        read_table(spark, data_dir, "patients"),
        requests,
        resolve_output_dir(spark, output_dir),
    )
    return update.decisions.filter(matches_kind)
