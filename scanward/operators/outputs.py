"""Derive findings from stored raw model outputs and evaluate them against human reader labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnan,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from scanward.functions import labels
from scanward.functions.json_text import create_literal_df
from scanward.functions.numbers import sigmoid
from scanward.operators.ordering import scan_in_order
from scanward.operators.scorers import OutputClass, get_active_classes
from scanward.operators.scoring import TRIAGE_THRESHOLD
from scanward.operators.severity import Grade, detected_findings, label_findings


def with_output_findings(
    outputs: DataFrame,
    classes: Sequence[OutputClass],
    grades: Mapping[str, Grade],
    threshold: float = TRIAGE_THRESHOLD,
) -> DataFrame:
    """Add `findings`. Rows with null logits get an 'Error' finding that includes their `error_text`."""
    logits = col("logits")
    detected = detected_findings(
        logits, [cls.disease for cls in classes], grades, threshold
    )
    findings = label_findings(col("findings"), logits.isNull(), col("error_text"))
    return outputs.withColumn("findings", detected).withColumn("findings", findings)


def threshold_sweep(
    outputs: DataFrame,
    classes: Sequence[OutputClass],
    grades: Mapping[str, Grade],
    threshold_pcts: Sequence[int] = (50, 65, 70),
) -> DataFrame:
    """Count outputs and findings by threshold and severity level in a single pass."""
    logits = col("logits")
    candidates = detected_findings(
        logits, [cls.disease for cls in classes], grades, min(threshold_pcts) / 100
    )

    def get_severity_levels(pct: int) -> Column:
        detected = F.filter(
            "candidates", lambda finding: finding["probability"] >= pct / 100
        )
        return struct(
            lit(pct).alias("threshold_pct"), detected["severity_level"].alias("levels")
        )

    level = when(logits.isNull(), labels.FAILED_LEVEL).otherwise(
        coalesce(array_max("levels"), lit(0))
    )
    triaged_df = (
        outputs.withColumn("candidates", coalesce(candidates, array()))
        .select("logits", inline(array(*map(get_severity_levels, threshold_pcts))))
        .select(
            "threshold_pct",
            level.alias("severity_level"),
            size("levels").alias("findings"),
        )
    )
    combinations = [
        {"threshold_pct": pct, "severity_level": severity_level}
        for pct in threshold_pcts
        for severity_level in (labels.FAILED_LEVEL, *labels.LEVELS)
    ]
    combinations_df = create_literal_df(
        outputs.sparkSession, combinations, "threshold_pct int, severity_level int"
    )
    return (
        triaged_df.unionByName(combinations_df, allowMissingColumns=True)
        .groupBy("threshold_pct", "severity_level")
        .agg(
            F.count("findings").alias("output_count"),
            F.sum("findings").alias("finding_count"),
        )
        .fillna({"finding_count": 0})
    )


def count_reader_labels(
    outputs: DataFrame, classes: Sequence[OutputClass]
) -> DataFrame:
    """Count positive and negative reader labels per class and distinct logit, skipping unreviewed images."""
    is_confirmed = coalesce(array_contains("confirmed", col("disease")), lit(False))
    return (
        outputs.filter(col("confirmed").isNotNull())
        .select("confirmed", posexplode("logits").alias("place", "logit"))
        .filter(col("logit").isNotNull() & ~isnan("logit"))
        .join(broadcast(get_active_classes(outputs.sparkSession, classes)), "place")
        .groupBy("place", col("logit").cast("double").alias("logit"))
        .agg(
            count_if(is_confirmed).alias("positives"),
            count_if(~is_confirmed).alias("negatives"),
        )
    )


def reader_agreement(
    outputs: DataFrame,
    classes: Sequence[OutputClass],
    threshold: float = TRIAGE_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix at `threshold` and the exact ROC AUC for each disease.

    The AUC uses cumulative counts to avoid a pairwise join: each positive case counts all negatives
    with a lower logit and half of those with the same logit.
    """
    positives = col("positives")
    negatives = col("negatives")
    cumulative_df = scan_in_order(
        count_reader_labels(outputs, classes),
        group=["place"],
        order=["logit"],
        running={"negatives_so_far": negatives},
    )
    is_predicted_positive = sigmoid(col("logit")) >= threshold
    confusion_counts = {
        "true_pos": when(is_predicted_positive, positives),
        "false_pos": when(is_predicted_positive, negatives),
        "false_neg": when(~is_predicted_positive, positives),
        "true_neg": when(~is_predicted_positive, negatives),
    }
    mann_whitney_u = F.sum(positives * (col("negatives_so_far") - negatives / 2))
    metrics_df = cumulative_df.groupBy("place").agg(
        *[F.sum(count).alias(name) for name, count in confusion_counts.items()],
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
    all_classes_df = get_active_classes(outputs.sparkSession, classes).join(
        metrics_df, "place", "left"
    )
    return all_classes_df.fillna(0, list(confusion_counts)).drop("place")
