"""Plans for batch scoring and for model evaluation, calibration and training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from scanward.jobs import exports
from scanward.learning import calibration, finding_scorer
from scanward.operators import audits, outputs, scoring, severity
from scanward.operators.cases import top_finding_columns
from scanward.operators.scorers import LinearScorer, OutputClass, Scorer, load_classes
from scanward.operators.scoring import DEFAULT_THRESHOLD, TRIAGE_THRESHOLD, Labeller
from scanward.plans.defaults import stored_labeller
from scanward.sources.image_store import read_images
from scanward.sources.tables import read_table, write_table
from scanward.workspace import resolve_output_dir


def batch_score_images(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    scorer: Scorer | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Label every file in the image store; `scorer` defaults to the linear scorer in `data_dir`."""
    scorer = scorer or LinearScorer.from_table(
        read_table(spark, data_dir, "model_classes")
    )
    labeller = Labeller(scorer, _read_grades(spark, data_dir), threshold)
    files = read_images(spark, data_dir)
    return exports.label_images(
        files, labeller, resolve_output_dir(spark, output_dir)
    ).select(
        "file_path",
        size("findings").alias("finding_count"),
        *top_finding_columns(),
        "label_json",
    )


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each disease for every stored image."""
    scorer = LinearScorer.from_table(read_table(spark, data_dir, "model_classes"))
    return scoring.compute_class_probabilities(read_images(spark, data_dir), scorer)


def severity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective severity rules, plus any model classes that have no rule."""
    rules = read_table(spark, data_dir, "severity_rules")
    return severity.build_severity_lookup(
        rules, read_table(spark, data_dir, "model_classes")
    )


def findings_from_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TRIAGE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a label for each stored model output and return its ranked findings, one per row."""
    labelled = exports.label_outputs(
        *_read_outputs_and_classes(spark, data_dir),
        _read_grades(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        threshold,
    )
    return labelled.select(
        "output_id", posexplode("findings").alias("place", "finding")
    ).select(
        "output_id",
        (col("place") + 1).alias("finding_no"),
        "finding.disease",
        "finding.probability",
        "finding.severity_level",
        "finding.severity_name",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity level distribution at each candidate finding threshold."""
    return outputs.threshold_sweep(
        *_read_outputs_and_classes(spark, data_dir), _read_grades(spark, data_dir)
    )


def model_change_matrix(
    spark: SparkSession, data_dir: str, *, threshold: float = TRIAGE_THRESHOLD
) -> DataFrame:
    """Compare stored severity levels with the current scorer's levels for the same images, to preview a backfill."""
    return audits.model_change_matrix(
        read_table(spark, data_dir, "predictions"),
        read_images(spark, data_dir),
        stored_labeller(spark, data_dir, threshold),
    )


def reader_agreement(
    spark: SparkSession, data_dir: str, *, threshold: float = TRIAGE_THRESHOLD
) -> DataFrame:
    """Compute the model's confusion matrix and AUC per disease against human reader labels."""
    return outputs.reader_agreement(
        *_read_outputs_and_classes(spark, data_dir), threshold
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-disease calibration of the model's probabilities against reader labels."""
    return calibration.calibrate(*_read_outputs_and_classes(spark, data_dir))


def train_finding_scorer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a scorer on reader labels, save it as `model_classes` and return its held-out predictions."""
    manifest_lines = read_table(spark, data_dir, "manifest_lines")
    files = read_images(spark, data_dir)
    training_result = finding_scorer.train(
        finding_scorer.build_labelled_examples(manifest_lines, files)
    )
    write_table(
        training_result.scorer.to_table(spark),
        resolve_output_dir(spark, output_dir),
        "model_classes",
    )
    return training_result.held_out


def _read_grades(spark: SparkSession, data_dir: str) -> dict[str, severity.Grade]:
    return severity.load_grades(read_table(spark, data_dir, "severity_rules"))


def _read_outputs_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[OutputClass]]:
    classes = load_classes(read_table(spark, data_dir, "model_classes"))
    return read_table(spark, data_dir, "model_outputs"), classes
