"""Reconciliation checks that find where images were dropped between storage, the message topic and predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from scanward.functions import clock, labels
from scanward.functions.messages import with_message_fields
from scanward.functions.paths import LANDING_ROOT, store_path
from scanward.functions.text import has_text
from scanward.operators.cases import (
    as_cases,
    case_level,
    first_finding,
    has_failed,
    has_findings,
    is_open,
    get_timestamped_cases,
)
from scanward.operators.images import byte_length
from scanward.operators.scoring import Labeller
from scanward.operators.skew import anti_join_groups, salted_join
from scanward.workspace import materialize


def find_unscored_messages(messages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return images that have a message but no stored prediction, with details of their first message."""
    published_images = (
        with_message_fields(messages)
        .filter(has_text(col("image_index")))
        .groupBy("image_index")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            min_by("published_at", "msg_offset").alias("published_at"),
            min_by("hdfs_path", "msg_offset").alias("hdfs_path"),
        )
    )
    return anti_join_groups(published_images, predictions, "image_index")


def find_orphan_images(
    files: DataFrame,
    messages: DataFrame,
    predictions: DataFrame,
    landing_root: str = LANDING_ROOT,
) -> DataFrame:
    """Return files in the landing zone that are not referenced by any message or prediction."""
    locations = predictions.select("hdfs_path").unionByName(
        with_message_fields(messages).select("hdfs_path")
    )
    referenced_paths = locations.select(
        store_path(col("hdfs_path")).alias("file_path")
    ).distinct()
    return (
        files.filter(col("file_path").startswith(landing_root))
        .select("file_path", "modified_at", byte_length().alias("byte_length"))
        .join(referenced_paths, "file_path", "left_anti")
    )


def failures_by_hour(predictions: DataFrame) -> DataFrame:
    """Count scoring failures per UTC hour, and how many were recovered by a later attempt on the same image."""
    attempts = materialize(
        get_timestamped_cases(predictions).select(
            "prediction_id",
            "image_index",
            clock.hour_start(col("created_at")).alias("hour_start"),
            has_failed().alias("failed"),
            has_findings().alias("labelled"),
        )
    )
    keyed_attempts = attempts.filter(col("image_index").isNotNull())
    last_successes = (
        keyed_attempts.filter("labelled AND NOT failed")
        .groupBy("image_index")
        .agg(F.max("prediction_id").alias("success"))
    )
    recoveries = (
        salted_join(
            keyed_attempts.filter("failed"),
            last_successes,
            "image_index",
            spread_by="prediction_id",
            how="inner",
        )
        .filter("success > prediction_id")
        .groupBy("hour_start")
        .agg(count("*").alias("recovered_count"))
    )
    hourly_counts = attempts.groupBy("hour_start").agg(
        count("*").alias("case_count"),
        count_if("failed").alias("failed_count"),
        count_if(~col("labelled")).alias("unlabelled_count"),
    )
    return (
        hourly_counts.join(recoveries, "hour_start", "left")
        .fillna({"recovered_count": 0})
        .withColumn("failure_rate", col("failed_count") / col("case_count"))
    )


def model_change_matrix(
    predictions: DataFrame, files: DataFrame, labeller: Labeller
) -> DataFrame:
    """Count cases by their stored severity level and the level obtained by rescoring their image with `labeller`.

    Nearly every file has a prediction, so all files are scored in place and only the levels are joined.
    """
    stored_counts = (
        as_cases(predictions)
        .groupBy(
            store_path(col("hdfs_path")).alias("file_path"),
            case_level().alias("stored_level"),
        )
        .agg(count("*").alias("case_count"), count_if(is_open()).alias("open_cases"))
    )
    rescored = labeller.label_files(files).select(
        "file_path", labels.get_severity_level(first_finding()).alias("new_level")
    )
    return (
        stored_counts.join(rescored, "file_path")
        .groupBy("stored_level", "new_level")
        .agg(
            F.sum("case_count").alias("case_count"),
            F.sum("open_cases").alias("open_cases"),
        )
    )
