"""Republish messages for images left without a prediction by a lost batch or a failed publish."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct

from scanward.functions import paths
from scanward.functions.messages import MESSAGE_FIELDS, encode_message
from scanward.operators import audits
from scanward.operators.skew import broadcast_or_salted_join

RECOVERY_SOURCE = "recovery"
UNSCORED, UNANNOUNCED = "unscored", "unannounced"


def build_recovery_messages(
    messages: DataFrame, predictions: DataFrame, files: DataFrame
) -> DataFrame:
    """Build one recovery message per `lost_item`, with its `cause`, `image_index` and `hdfs_path`.

    An image with a message but no prediction reuses its first message. An orphaned image gets a message with only its
    name and path. Both keep their original timestamp to preserve the case's wait time.
    """
    unscored = (
        audits.find_unscored_messages(messages, predictions)
        .join(
            messages.select(col("msg_offset").alias("first_offset"), "payload"),
            "first_offset",
        )
        .withColumns({"cause": lit(UNSCORED), "lost_item": col("image_index")})
    )
    path = col("file_path")
    null_fields = {
        column: lit(None).cast(data_type) for column, _, data_type in MESSAGE_FIELDS
    }
    orphaned = (
        audits.find_orphan_images(files, messages, predictions)
        .filter(paths.has_image_extension(path))
        .withColumns(
            null_fields | {"image_index": paths.file_name(path), "hdfs_path": path}
        )
        .withColumns(
            {"cause": lit(UNANNOUNCED), "lost_item": path, "payload": encode_message()}
        )
        .withColumnRenamed("modified_at", "published_at")
    )
    columns = (
        "cause",
        "lost_item",
        "image_index",
        "hdfs_path",
        "published_at",
        "payload",
    )
    recovery_messages = unscored.select(*columns).union(orphaned.select(*columns))
    return recovery_messages.withColumn(
        "message_key", concat_ws(":", "cause", "lost_item")
    )


def get_recovered_predictions(
    recovery_messages: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the predictions for messages from `build_recovery_messages`, with their `cause` and `lost_item`.

    No earlier prediction matches both the name and path of a lost image, so the pair works as a join key on any topic.
    """
    join_key = struct("image_index", "hdfs_path")
    causes = recovery_messages.select(join_key.alias("image"), "cause", "lost_item")
    recovered = broadcast_or_salted_join(
        predictions.withColumn("image", join_key),
        causes,
        "image",
        spread_by="prediction_id",
        how="inner",
    )
    return recovered.drop("image")
