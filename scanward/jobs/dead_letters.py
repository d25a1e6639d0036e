"""Replay the scoring stream's dead letters once their files have arrived or been replaced."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    max_by,
    when,
    zeroifnull,
)

from scanward import schemas
from scanward.functions.json_text import to_json_with_nulls
from scanward.operators.cases import with_failure_flag
from scanward.operators.changes import RELABEL
from scanward.operators.narrowing import KeyFilter
from scanward.operators.scoring import Labeller
from scanward.operators.skew import salted_join
from scanward.sources.image_store import ImageSource
from scanward.sources.store import PREDICTIONS
from scanward.sources.tables import get_table
from scanward.streaming.scoring import ScoringStream
from scanward.workspace import materialize

RECOVERED = "recovered"
WITHDRAWN = "withdrawn"
UNUSABLE = "unusable"
WAITING = "waiting"
FAILING = "failing"

_ATTEMPTS_SCHEMA = "prediction_id string, attempted_at timestamp, file_time timestamp, cause string, new_label string"


class DeadLetterQueue:
    """A scoring stream's dead-letter queue, with its retry history in `dead_letter_attempts`.

    Each dead letter is retried once per file version, so frequent replays do not repeatedly decode the same corrupt
    files. A recovered case keeps its ID, which preserves its marks and wait time.
    """

    def __init__(self, stream: ScoringStream):
        self.store = stream.store
        self.letters = stream.dead_letters
        self.attempts = get_table(
            self.store.spark,
            self.store.folder,
            "dead_letter_attempts",
            _ATTEMPTS_SCHEMA,
        )

    def replay(
        self, images: ImageSource, labeller: Labeller, *, retry_unchanged: bool = False
    ) -> int:
        """Retry eligible dead letters, record the new labels in the store, and return the number of recovered cases.

        `retry_unchanged` also retries file versions already attempted, e.g. after a decoder upgrade. Labels are read
        from the persisted attempts, so if a replay fails between its two writes, the next one completes it.
        """
        prediction_ids = self.letters.read().select("prediction_id")
        predictions = with_failure_flag(
            self.store.predictions_of(prediction_ids).join(
                prediction_ids, "prediction_id", "left_semi"
            )
        )
        failed = materialize(
            predictions.filter("failed").select("prediction_id", "hdfs_path")
        )
        retryable = self._with_files(failed, images)
        if not retry_unchanged:
            retryable = retryable.join(
                self.attempts.read(), ["prediction_id", "file_time"], "left_anti"
            )
        if not (retryable := materialize(retryable)).isEmpty():
            self.attempts.append(_retry_scoring(retryable, images, labeller))
        succeeded = (
            self.attempts.read()
            .filter("cause IS NULL")
            .join(failed, "prediction_id", "left_semi")
        )
        labels = succeeded.groupBy("prediction_id").agg(
            max_by("new_label", "attempted_at").alias("new_label")
        )
        return self.store.record_labels(materialize(labels))

    def outcomes(self) -> DataFrame:
        """Return each dead letter with its original `cause`, number of retry `attempts` and `status`.

        The status is 'recovered' (by a replay or any other job, at `recovered_at`), 'withdrawn' (prediction deleted),
        'unusable' (no file path in the message), 'waiting' (file missing) or 'failing'. `last_cause` is the cause of
        the latest failure.
        """
        dead_letters = self.letters.read().select(
            "source", "msg_offset", "prediction_id", "file_path", "cause"
        )
        predictions = with_failure_flag(self.store.predictions_of(dead_letters)).select(
            "prediction_id", "failed"
        )
        relabelled = with_failure_flag(
            self.store.logs[PREDICTIONS].read().filter(col("action") == RELABEL)
        )
        recovery_times = (
            relabelled.filter("NOT failed")
            .groupBy("prediction_id")
            .agg(F.min("changed_at").alias("mended_at"))
        )
        last_cause = max_by(
            "cause", when(isnotnull("cause"), col("attempted_at"))
        ).alias("last_cause")
        retry_stats = (
            self.attempts.read()
            .groupBy("prediction_id")
            .agg(count("*").alias("attempts"), last_cause)
        )
        enriched = dead_letters
        for lookup in (predictions, recovery_times, retry_stats):
            enriched = enriched.join(lookup, "prediction_id", "left")
        cause = coalesce("last_cause", "cause")
        status = (
            when(isnull("failed"), WITHDRAWN)
            .when(~col("failed"), RECOVERED)
            .when(isnull("file_path"), UNUSABLE)
            .when(cause == "no_file", WAITING)
            .otherwise(FAILING)
        )
        return enriched.select(
            *dead_letters.columns,
            status.alias("status"),
            zeroifnull("attempts").alias("attempts"),
            cause.alias("last_cause"),
            when(status == RECOVERED, col("mended_at")).alias("recovered_at"),
        )

    def _with_files(self, failed: DataFrame, images: ImageSource) -> DataFrame:
        """Return the `failed` predictions whose file now exists, with the `file_time` of its latest version."""
        with_paths = materialize(
            failed.join(
                self.letters.read().select("prediction_id", "file_path"),
                "prediction_id",
            )
        )
        versions = images.files_for(failed).select("file_path", "modified_at")
        matching_versions = KeyFilter(with_paths, "file_path").narrow(versions)
        latest_versions = matching_versions.groupBy("file_path").agg(
            F.max("modified_at").alias("file_time")
        )
        return salted_join(
            with_paths,
            latest_versions,
            "file_path",
            spread_by="prediction_id",
            how="inner",
        ).drop("file_path")


def _retry_scoring(
    retryable: DataFrame, images: ImageSource, labeller: Labeller
) -> DataFrame:
    scored = labeller.label_rows(
        retryable, images.files_for(retryable), "prediction_id"
    ).withColumns(
        {
            "attempted_at": current_timestamp(),
            "cause": col("failure.cause"),
            "new_label": when(isnull("failure"), to_json_with_nulls(col("findings"))),
        }
    )
    return scored.select(*schemas.column_names(_ATTEMPTS_SCHEMA))
