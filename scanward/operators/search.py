"""Search predictions by recency, patient, image, risk and name. A higher id is treated as newer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, lit

from scanward.arguments import require_between
from scanward.functions import labels
from scanward.functions.numbers import nullify_non_finite
from scanward.functions.text import name_matches
from scanward.operators.ordering import (
    first_per_key,
    with_row_numbers,
    paginate,
    row_count,
)
from scanward.operators.patients import filter_by_name
from scanward.operators.skew import broadcast_or_salted_join

MAX_PAGE_SIZE = 100


def recent_page(
    predictions: DataFrame,
    *,
    limit: int = 10,
    skip: int = 0,
    before_id: str | None = None,
) -> DataFrame:
    """Return a page of predictions, newest first, with `row_no` and the table's row count as `total`.

    A large `skip` requires a full sort. For deep pages, use keyset pagination by passing the previous
    page's last id as `before_id`. Row numbers then restart after that id.
    """
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    require_between("skip", skip, 0)
    candidates_df = (
        predictions
        if before_id is None
        else predictions.filter(col("prediction_id") < before_id)
    )
    page_df = paginate(
        nullify_non_finite(candidates_df), [desc("prediction_id")], limit, skip
    )
    return page_df.withColumn("total", row_count(predictions))


def find_by_patient(predictions: DataFrame, patient_id: str) -> DataFrame:
    """Return all of a patient's predictions, unpaginated and numbered newest first, with their count as `total`."""
    history_df = predictions.filter(col("patient_id") == patient_id)
    return with_row_numbers(nullify_non_finite(history_df), [desc("prediction_id")])


def get_first_per_image(predictions: DataFrame) -> DataFrame:
    """Return the full row of the earliest prediction for each image."""
    valid_df = nullify_non_finite(predictions).filter(col("image_index").isNotNull())
    return first_per_key(valid_df, ["image_index"], ["prediction_id"])


def find_by_images(predictions: DataFrame, image_names: Sequence[str]) -> DataFrame:
    """Return the earliest prediction, if any, for each of the given images."""
    return get_first_per_image(
        predictions.filter(col("image_index").isin(list(image_names)))
    )


def high_risk(
    predictions: DataFrame, *, threshold: int = labels.SEVERE_LEVEL, limit: int = 20
) -> DataFrame:
    """Return the latest predictions with any finding at or above `threshold`; `total` is the page's row count.

    The label is matched as text so that severe findings in truncated JSON are not missed.
    """
    require_between("threshold", threshold, 1, max(labels.LEVELS))
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    high_risk_df = predictions.filter(
        col("predicted_label").rlike(rf'"severity_level":\s*[{threshold}-9]')
    )
    page_df = paginate(nullify_non_finite(high_risk_df), [desc("prediction_id")], limit)
    return page_df.withColumn("total", count("*").over(Window.partitionBy()))


def find_by_name(
    predictions: DataFrame, patients: DataFrame, pattern: str
) -> DataFrame:
    """Return predictions whose patient name matches a regex, either on the prediction or in the registry."""
    matched_ids_df = (
        filter_by_name(patients, pattern)
        .groupBy("patient_id")
        .agg(lit(True).alias("by_registry"))
    )
    df = broadcast_or_salted_join(
        predictions, matched_ids_df, "patient_id", spread_by="prediction_id"
    ).withColumns(
        {
            "by_own_name": name_matches(col("patient_name"), pattern),
            "by_registry": col("by_registry").isNotNull(),
        }
    )
    return with_row_numbers(
        nullify_non_finite(df.filter("by_own_name OR by_registry")),
        [desc("prediction_id")],
    )
