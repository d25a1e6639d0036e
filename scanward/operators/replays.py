"""Handle images that were scored more than once because of replayed batches or retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from scanward.functions.messages import MESSAGE_COLUMNS
from scanward.functions.text import has_text
from scanward.operators.cases import is_open, with_failure_flag
from scanward.operators.skew import salted_join


def find_replayed_images(predictions: DataFrame) -> DataFrame:
    """Return images with duplicate predictions, with the prediction to keep and the merged examined state.

    The oldest successful prediction is kept, or the oldest overall if all of them failed.
    """
    # Labels can be kilobytes long, so compare their digests instead.
    label_digest = unhex(sha2("predicted_label", 256))
    return (
        with_failure_flag(predictions)
        .filter(col("image_index").isNotNull())
        .groupBy("image_index")
        .agg(
            count("*").alias("copies"),
            F.min(struct("failed", "prediction_id"))["prediction_id"].alias("kept_id"),
            count_distinct(label_digest).alias("distinct_labels"),
            bool_or(~is_open()).alias("examined"),
            F.min(when(~is_open(), col("examined_at"))).alias("examined_at"),
        )
        .filter(col("copies") > 1)
    )


def get_replayed_predictions(
    predictions: DataFrame, replayed_images: DataFrame
) -> DataFrame:
    """Return all predictions for `replayed_images` with the merged examined state and an `is_kept` flag."""
    merged_state_df = replayed_images.select(
        "image_index", "kept_id", "examined", "examined_at"
    )
    base_df = predictions.drop("examined", "examined_at")
    duplicates_df = salted_join(
        base_df, merged_state_df, "image_index", spread_by="prediction_id", how="inner"
    )
    return duplicates_df.select(
        *predictions.columns, (col("prediction_id") == col("kept_id")).alias("is_kept")
    )


def find_images_to_retry(predictions: DataFrame) -> DataFrame:
    """Return `prediction_id` and the message fields for images whose latest prediction failed and has a file path."""
    age = col("patient_age")
    fields = {name: col(name) for name in ("prediction_id", *MESSAGE_COLUMNS)}
    fields["patient_age"] = when(age == age.try_cast("int"), age.try_cast("int"))
    # Populate the payload only for failures to reduce shuffle size.
    retry_payload = when(
        col("failed") & has_text(col("hdfs_path")),
        struct(*[value.alias(name) for name, value in fields.items()]),
    )
    return (
        with_failure_flag(predictions)
        .filter(col("image_index").isNotNull())
        .groupBy("image_index")
        .agg(max_by(retry_payload, "prediction_id").alias("retry"))
        .filter(col("retry").isNotNull())
        .select("retry.*")
    )
