"""Image scoring. Decoding and inference run in Python; thresholds, grades and labels are Spark expressions."""

import functools
import operator
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
)

from scanward.arguments import require_probability
from scanward.functions.numbers import sigmoid
from scanward.functions.paths import store_path
from scanward.imaging import pixels
from scanward.operators.decoding import measure_images
from scanward.operators.ordering import last_per_key
from scanward.operators.scorers import LinearScorer, Scorer, get_active_classes
from scanward.operators.severity import (
    Grade,
    detected_findings,
    label_findings,
    load_grades,
)
from scanward.operators.skew import salted_join

# A probability at or above the threshold is a finding. Triage uses a lower threshold for higher sensitivity.
DEFAULT_THRESHOLD = 0.7
TRIAGE_THRESHOLD = 0.65


def compute_logits(
    files: DataFrame, scorer: Scorer, requested_paths: DataFrame | None = None
) -> DataFrame:
    """Replace each file's bytes with its `logits`, or with a `decode_error` if decoding fails."""

    def score_image(image: pixels.DecodedImage) -> dict[str, object]:
        return {"logits": scorer.logits(image.prepared)}

    return measure_images(files, score_image, "logits array<double>", requested_paths)


def compute_class_probabilities(files: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the probability of each active class for every decodable image, without applying a threshold."""
    logits_df = compute_logits(files.select("file_path", "file_bytes"), scorer)
    return (
        logits_df.select("file_path", posexplode("logits").alias("place", "logit"))
        .join(
            broadcast(get_active_classes(files.sparkSession, scorer.classes)), "place"
        )
        .select(
            "file_path",
            "class_no",
            "disease",
            sigmoid(col("logit")).alias("probability"),
        )
    )


@dataclass(frozen=True)
class Labeller:
    """Labels images with findings using a scorer, severity grades and a probability threshold."""

    scorer: Scorer
    grades: Mapping[str, Grade]
    threshold: float = DEFAULT_THRESHOLD

    def __post_init__(self) -> None:
        require_probability("threshold", self.threshold)

    @classmethod
    def from_tables(
        cls, classes: DataFrame, rules: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> "Labeller":
        return cls(LinearScorer.from_table(classes), load_grades(rules), threshold)

    def label_files(self, files: DataFrame) -> DataFrame:
        """Return `file_path` and `findings` for each file. Undecodable files get an 'Error' finding."""
        scored_df = compute_logits(
            files.select("file_path", *_content_columns(files)), self.scorer
        )
        return self._with_findings(scored_df, col("decode_error")).select(
            "file_path", "findings"
        )

    def label_rows(self, df: DataFrame, files: DataFrame, id_column: str) -> DataFrame:
        """Add `findings` and `failure` to rows that are keyed by `id_column` and reference an image in `hdfs_path`.

        `failure` is null on success. For an 'Error' finding it holds the `cause`, the file's `byte_length` and a
        `detail` message. The cause is the first match among 'malformed' (if `df` has that flag), 'no_path',
        'no_file', 'empty_file', 'not_a_picture' and the catch-all 'undecodable'.

        Only referenced files are decoded, once each regardless of the number of references. `df` is read
        several times, so pass a materialized or cached DataFrame.
        """
        requests_df = df.withColumn("file_path", store_path(col("hdfs_path")))
        content = col("file_bytes")
        signature_checks = [
            substring(content, 1, len(signature)) == signature
            for signature in pixels.SIGNATURES
        ]
        images_df = files.select(
            "file_path",
            "modified_at",
            octet_length(content).cast("bigint").alias("byte_length"),
            functools.reduce(operator.or_, signature_checks).alias("is_picture"),
            *_content_columns(files),
        )
        latest_df = last_per_key(
            compute_logits(images_df, self.scorer, requests_df),
            ["file_path"],
            ["modified_at"],
        )
        scored_df = salted_join(
            requests_df, latest_df, "file_path", spread_by=id_column
        )
        is_malformed = col("malformed") if "malformed" in df.columns else lit(False)
        validated_df = scored_df.withColumn("failure", _failure_reason(is_malformed))
        return self._with_findings(validated_df, col("failure.detail")).select(
            *df.columns, "findings", "failure"
        )

    def _with_findings(self, scored_df: DataFrame, error_message: Column) -> DataFrame:
        logits = col("logits")
        diseases = [output_class.disease for output_class in self.scorer.classes]
        findings_df = scored_df.withColumn(
            "findings", detected_findings(logits, diseases, self.grades, self.threshold)
        )
        return findings_df.withColumn(
            "findings", label_findings(col("findings"), logits.isNull(), error_message)
        )


def _content_columns(files: DataFrame) -> list[str]:
    return [name for name in ("file_bytes", "file_uri") if name in files.columns]


def _failure_reason(is_malformed: Column) -> Column:
    def failure(cause: str, detail: str | Column = col("decode_error")) -> Column:
        return struct(
            lit(cause).alias("cause"), "byte_length", lit(detail).alias("detail")
        )

    return (
        when(is_malformed, failure("malformed", "the message is not a JSON object"))
        .when(isnull("file_path"), failure("no_path", "no image path"))
        .when(
            isnull("logits") & isnull("decode_error"),
            failure("no_file", expr("'no file at ' || file_path")),
        )
        .when(col("byte_length") == 0, failure("empty_file"))
        .when(~col("is_picture"), failure("not_a_picture"))
        .when(isnull("logits"), failure("undecodable"))
    )
