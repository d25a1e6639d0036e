"""Plans for exact and approximate aggregations over all predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scanward.operators import findings, sketches, statistics
from scanward.sources.tables import read_table


def overall_statistics(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Count cases overall, in the last 24 hours, and by the top finding's severity level and disease."""
    return statistics.overall_statistics(
        read_table(spark, data_dir, "predictions"), as_of=as_of
    )


def risk_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts by severity level and disease, including scoring failures, and the high-risk percentage."""
    return statistics.risk_statistics(read_table(spark, data_dir, "predictions"))


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics for the dashboard's cards, severity pie chart and top-ten chart."""
    return statistics.dashboard_panels(overall_statistics(spark, data_dir))


def daily_severity_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, examinations and distinct patients per clinic-local date and severity level."""
    return statistics.daily_census(read_table(spark, data_dir, "predictions"))


def finding_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for disease pairs found on the same image."""
    return findings.cooccurrence(read_table(spark, data_dir, "predictions"))


def disease_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each finding by age decade and sex."""
    return findings.prevalence_by_age_and_sex(
        read_table(spark, data_dir, "predictions")
    )


def approx_patients_per_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count for each finding, per clinic-local date and overall."""
    return sketches.estimate_patients_per_disease(
        read_table(spark, data_dir, "predictions")
    )


def approx_wait_percentiles(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Estimate the median and upper percentiles of current wait times per severity level."""
    return sketches.estimate_wait_percentiles(
        read_table(spark, data_dir, "predictions"), as_of=as_of
    )


def approx_frequent_patients(
    spark: SparkSession, data_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find patient IDs that account for a disproportionate share of predictions (heavy hitters)."""
    return sketches.find_frequent_patients(
        read_table(spark, data_dir, "predictions"), one_in=one_in
    )
