"""Cases: predictions enriched with a creation time and parsed label, used as the input to all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from scanward.functions import clock, labels

_MAX_ID_EPOCH_SECOND = 0xFFFFFFFF


def as_cases(
    predictions: DataFrame, fields: Sequence[str] = ("disease", "severity_level")
) -> DataFrame:
    """Add `created_at`, `label_state`, `findings` (with `fields`), `top_level` and `top_disease`.

    The last two describe the first finding and are null if there are no findings. Archived rows already
    have all of these columns and are returned unchanged.
    """
    if _is_archived(predictions):
        return predictions
    return labels.with_findings(with_creation_time(predictions), fields).withColumns(
        {
            "top_level": when(
                has_findings(), labels.get_severity_level(first_finding())
            ),
            "top_disease": when(has_findings(), labels.get_disease(first_finding())),
        }
    )


def get_timestamped_cases(predictions: DataFrame) -> DataFrame:
    """Return cases that have a creation time. This excludes imported predictions, which have none."""
    return as_cases(filter_by_creation_time(predictions))


def with_creation_time(predictions: DataFrame) -> DataFrame:
    if "created_at" in predictions.columns:
        return predictions
    return predictions.withColumn(
        "created_at", clock.creation_time(col("prediction_id"))
    )


def with_failure_flag(predictions: DataFrame) -> DataFrame:
    """Add the `failed` column, for jobs that need nothing else from the label.

    Failures have a negative severity level, so only the few labels that contain a negative number are parsed.
    """
    if _is_archived(predictions):
        return predictions.withColumn("failed", has_failed())
    label = col("predicted_label")
    candidate_label = when(may_have_failed(), label)
    parsed = as_cases(
        predictions.withColumns({"predicted_label": candidate_label, "_label": label})
    )
    flagged = parsed.withColumns(
        {"predicted_label": col("_label"), "failed": has_failed()}
    )
    return flagged.select(*predictions.columns, "failed")


def filter_by_creation_time(
    predictions: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Return predictions created in [`start`, `end`), given in epoch seconds, with their `created_at`.

    IDs have a timestamp prefix, so the bounds are also applied to the ID to enable Parquet row group pruning
    in the raw store. Uppercase hex digits sort first, so the lower bound is uppercase and the upper bound lowercase.
    """
    prediction_id = col("prediction_id")
    created_at = col("created_at")
    if "created_at" in predictions.columns:
        df = predictions.filter(created_at.isNotNull())
    else:
        df = predictions.filter(clock.is_object_id(prediction_id)).withColumn(
            "created_at", clock.extract_id_timestamp(prediction_id)
        )
    is_partitioned = "ingest_date" in predictions.columns
    if start is not None:
        df = df.filter(
            (prediction_id >= _id_prefix(start).upper())
            & (created_at >= clock.timestamp_literal(start))
        )
        if is_partitioned:
            df = df.filter(
                col("ingest_date") >= clock.utc_date(clock.timestamp_literal(start))
            )
    if end is not None:
        df = df.filter(
            (prediction_id < _id_prefix(end) + "g")
            & (created_at < clock.timestamp_literal(end))
        )
        if is_partitioned:
            df = df.filter(
                col("ingest_date") <= clock.utc_date(clock.timestamp_literal(end))
            )
    return df


def filter_by_creation_date(
    predictions: DataFrame, start_date: str | None, end_date: str | None
) -> DataFrame:
    """Return predictions created from `start_date` to `end_date` (YYYY-MM-DD, clinic local time); either may be None.

    The range ends just before 23:59:59 on `end_date`, matching the service's existing date filter.
    """
    if start_date is None and end_date is None:
        return with_creation_time(predictions)
    start = None if start_date is None else clock.local_midnight_epoch(start_date)
    end = (
        None
        if end_date is None
        else clock.local_midnight_epoch(end_date) + clock.DAY - 1
    )
    return filter_by_creation_time(predictions, start, end)


def first_finding() -> Column:
    return get("findings", 0)


def top_finding_columns() -> list[Column]:
    """Return the top finding's columns for a newly generated label, which always has at least one finding."""
    aliases = {
        "disease": "top_disease",
        "severity_level": "top_level",
        "probability": "top_probability",
    }
    return [first_finding()[field].alias(alias) for field, alias in aliases.items()]


def has_findings() -> Column:
    return expr(labels.HAS_FINDINGS)


def case_level() -> Column:
    """Return the severity level used for triage: the first finding's level, or 0 if there are no findings."""
    return coalesce("top_level", lit(0))


def has_failed() -> Column:
    return col("top_level").eqNullSafe(labels.FAILED_LEVEL)


def may_have_failed() -> Column:
    """Check whether the raw label contains a negative number, as every failure label does. Never null."""
    label = col("predicted_label")
    return label.isNotNull() & label.contains("-") & label.rlike(r":\s*-")


def is_open() -> Column:
    return ~col("examined").eqNullSafe(True)


def worklist_disease() -> Column:
    """Return the top disease, with fallback values for empty and malformed labels."""
    state = col("label_state")
    fallback = when(state == "empty", labels.NO_FINDING).when(
        state == "broken", labels.ERROR
    )
    return coalesce("top_disease", fallback)


def _is_archived(predictions: DataFrame) -> bool:
    return "findings" in predictions.columns


def _id_prefix(epoch_seconds: int) -> str:
    return f"{min(max(epoch_seconds, 0), _MAX_ID_EPOCH_SECOND):08x}"
