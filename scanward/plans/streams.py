"""Streaming jobs. Each processes all available input, stops, and returns its output.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
With an `interval` such as '5 seconds', it keeps running at that trigger interval instead. Jobs that stream
predictions also consume their changes, so examined marks and rescoring do not require a restart.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from scanward.functions import labels
from scanward.jobs import upkeep
from scanward.jobs.dead_letters import DeadLetterQueue
from scanward.jobs.feed import feed_manifest
from scanward.jobs.intake import ingest_uploads
from scanward.jobs.shared_ingest import SharedIngest
from scanward.operators.cases import as_cases, has_failed, top_finding_columns
from scanward.operators.scoring import TRIAGE_THRESHOLD
from scanward.plans.defaults import image_source, main_topic, stored_labeller
from scanward.sources.connectors import Sink
from scanward.sources.image_folder import ImageFolder
from scanward.sources.image_store import ImageSource, ImageStore, read_images
from scanward.sources.store import PREDICTIONS, Store
from scanward.sources.tables import (
    get_existing_table,
    read_table,
    stream_table,
    get_table,
)
from scanward.sources.topics import MAIN_SOURCE, FolderTopic, Topic, open_topic
from scanward.streaming.cases import ExaminedState, HighRiskAlerts, OverdueCases
from scanward.streaming.dashboard import (
    OPEN_METRIC,
    PUBLISH_INTERVAL,
    DashboardStatistics,
)
from scanward.streaming.latency import ScoringLatency
from scanward.streaming.scoring import ScoringStream
from scanward.streaming.store_monitor import StoreMonitor
from scanward.streaming.topic_monitors import (
    FirstAnnouncements,
    HourlyIntake,
    PatientVisits,
)
from scanward.streaming.worklist import LiveWorklist
from scanward.workspace import resolve_output_dir

Job = TypeVar("Job")


def stream_score_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TRIAGE_THRESHOLD,
    topic: str | Topic | None = None,
    image_folder: str | ImageSource | None = None,
    more_sinks: Sequence[Sink] = (),
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the main job: score each message's image and write to the results table and the archive.

    Messages and images are read from the tables in `data_dir`, unless `topic` or `image_folder` is given.
    """
    job, default_checkpoint = _open(ScoringStream, spark, output_dir, more_sinks)
    messages = main_topic(spark, data_dir, topic).stream()
    images = image_source(spark, data_dir, image_folder)
    labeller = stored_labeller(spark, data_dir, threshold)
    job.start(
        messages, images, labeller, checkpoint_dir or default_checkpoint, interval
    ).awaitTermination()
    return _select_scoring_results(job).drop("top_disease")


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str | Topic | None = None,
    image_folder: str | ImageSource | None = None,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Score pending messages and return the dead letters with their failure cause and payload."""
    folder = resolve_output_dir(spark, output_dir)
    stream_score_ingest(
        spark,
        data_dir,
        topic=topic,
        image_folder=image_folder,
        output_dir=folder,
        checkpoint_dir=checkpoint_dir,
    )
    dead_letters = ScoringStream(spark, folder).dead_letters.read()
    return dead_letters.filter(col("source") == MAIN_SOURCE).drop(
        "source", "prediction_id"
    )


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    threshold: float = TRIAGE_THRESHOLD,
    image_folder: str | ImageSource | None = None,
    retry_unchanged: bool = False,
) -> DataFrame:
    """Replay dead letters in `store_dir` whose file has since arrived or changed, and return each outcome.

    Safe to run alongside the store's scoring stream. Without `store_dir`, messages are first scored into a new store.
    """
    folder = resolve_output_dir(spark, store_dir)
    if store_dir is None:
        stream_score_ingest(
            spark,
            data_dir,
            threshold=threshold,
            image_folder=image_folder,
            output_dir=folder,
        )
    dlq = DeadLetterQueue(ScoringStream(spark, folder))
    images = image_source(spark, data_dir, image_folder)
    labeller = stored_labeller(spark, data_dir, threshold)
    dlq.replay(images, labeller, retry_unchanged=retry_unchanged)
    return dlq.outcomes()


def shared_store_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TRIAGE_THRESHOLD,
    topic: str | Topic | None = None,
    upload_topic: str | Topic | None = None,
    feed_topic: str | Topic | None = None,
    image_dir: str | None = None,
    store_dir: str | None = None,
    archive_dir: str | None = None,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the message topic, uploads and the manifest feed into one store, and return each result with its source.

    Upload and feed images are written as individual files to `image_dir`. Omitted paths default to under `store_dir`.
    """
    folder = resolve_output_dir(spark, store_dir)
    job = SharedIngest(
        scoring=ScoringStream(spark, folder, archive_dir=archive_dir),
        topic=main_topic(spark, data_dir, topic),
        upload_topic=open_topic(spark, upload_topic, folder, "upload_messages"),
        feed_topic=open_topic(spark, feed_topic, folder, "feed_messages"),
        given_images=ImageStore(spark, data_dir),
        landing=ImageFolder(spark, image_dir or f"{folder}/images"),
    )
    job.take_in(
        *[
            read_table(spark, data_dir, name)
            for name in ("uploads", "patients", "manifest_lines")
        ]
    )
    checkpoint = checkpoint_dir or f"{folder}/checkpoints/{SharedIngest.__name__}"
    job.score(stored_labeller(spark, data_dir, threshold), checkpoint, interval)
    return as_cases(job.results(), ("disease", "probability", "severity_level")).select(
        "source",
        "source_id",
        "prediction_id",
        "known_patient_id",
        has_failed().alias("failed"),
        *top_finding_columns(),
    )


def upload_to_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TRIAGE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest and score the uploads, and return the result for each accepted upload."""
    folder = resolve_output_dir(spark, output_dir)
    intake = ingest_uploads(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "patients"),
        folder,
    )
    return intake.verdicts.join(
        _score_ingested_images(spark, data_dir, folder, threshold), "image_index"
    ).select(
        "upload_id",
        "image_format",
        (col("top_level") == labels.FAILED_LEVEL).alias("failed"),
        "top_disease",
        "top_level",
        "top_probability",
    )


def feed_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = TRIAGE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the initial load: ingest the manifest, score its images, and count results by top disease and level."""
    folder = resolve_output_dir(spark, output_dir)
    feed_manifest(
        read_table(spark, data_dir, "manifest_lines"),
        read_images(spark, data_dir),
        folder,
    )
    return (
        _score_ingested_images(spark, data_dir, folder, threshold)
        .groupBy("top_disease", "top_level")
        .agg(
            count("*").alias("prediction_count"),
            count_distinct("image_index").alias("image_count"),
        )
    )


def stream_dashboard_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
    interval: str | None = PUBLISH_INTERVAL,
) -> DataFrame:
    """Update dashboard statistics as predictions arrive, by default every five seconds until stopped."""
    job, checkpoint = _open(DashboardStatistics, spark, output_dir)
    job.start(
        _stream_predictions(spark, data_dir), checkpoint, interval, as_of
    ).awaitTermination()
    return job.read().filter(col("metric") != OPEN_METRIC)


def live_store_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    threshold: float = TRIAGE_THRESHOLD,
    output_dir: str | None = None,
    interval: str | None = PUBLISH_INTERVAL,
) -> DataFrame:
    """Keep the dashboard and alerts in sync with a store through its load, mark and rescore stages.

    Uses the store in `output_dir`. The monitor processes each stage before the next is written, and a snapshot from
    each stage's first run is saved to `stage_counts`. With an `interval`, it then keeps running until stopped.
    """
    store = Store(spark, resolve_output_dir(spark, output_dir))
    monitor = StoreMonitor(store, store.folder, contacts=Store(spark, data_dir))
    images = ImageStore(spark, data_dir)
    labeller = stored_labeller(spark, data_dir, threshold)
    stages = {
        "loaded": lambda: store.start_from(data_dir, PREDICTIONS),
        "marked": lambda: store.record_marks(
            read_table(spark, data_dir, "examined_marks")
        ),
        "rescored": lambda: upkeep.rescore_failures(store, images, labeller),
    }
    stage_counts = get_table(spark, store.folder, "stage_counts")
    for stage, run_stage in stages.items():
        run_stage()
        monitor.run(None, as_of)
        stage_counts.append(
            monitor.read().select(lit(stage).alias("stage"), "*"), stage
        )
    if interval:
        monitor.run(interval, as_of)
    return stage_counts.read()


def stream_live_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the worklist of the most urgent cases as predictions and examined marks arrive."""
    job, checkpoint = _open(LiveWorklist, spark, output_dir)
    job.start(
        *_stream_predictions_and_marks(spark, data_dir), checkpoint, interval, as_of
    ).awaitTermination()
    return job.read()


def stream_examined_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each prediction's examined flag, handling late and duplicate marks."""
    job, checkpoint = _open(ExaminedState, spark, output_dir)
    job.start(
        stream_table(spark, data_dir, "examined_marks"), checkpoint, interval
    ).awaitTermination()
    return job.read()


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert with contact details for each incoming open case that has a severe finding."""
    job, checkpoint = _open(HighRiskAlerts, spark, output_dir)
    predictions = _stream_predictions(spark, data_dir)
    job.start(
        predictions,
        lambda: read_table(spark, data_dir, "patients"),
        checkpoint,
        interval,
    ).awaitTermination()
    return job.read()


def stream_overdue_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track whether each severe case was marked as examined within 24 hours."""
    job, checkpoint = _open(OverdueCases, spark, output_dir)
    job.start(
        *_stream_predictions_and_marks(spark, data_dir), checkpoint, interval, as_of
    ).awaitTermination()
    return job.read(as_of)


def stream_hourly_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count the topic's messages, malformed payloads, distinct images and distinct patients per hour."""
    job, checkpoint = _open(HourlyIntake, spark, output_dir)
    job.start(
        stream_table(spark, data_dir, "scan_messages"), checkpoint, interval
    ).awaitTermination()
    return job.read()


def stream_announce_once(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the topic, keeping the first message for each image."""
    job, checkpoint = _open(FirstAnnouncements, spark, output_dir)
    job.start(
        stream_table(spark, data_dir, "scan_messages"), checkpoint, interval
    ).awaitTermination()
    return job.read()


def stream_patient_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each patient's scan messages into visits."""
    job, checkpoint = _open(PatientVisits, spark, output_dir)
    job.start(
        stream_table(spark, data_dir, "scan_messages"), checkpoint, interval
    ).awaitTermination()
    return job.read()


def stream_scoring_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the latency in seconds from each message to its prediction, or null if none arrives within an hour."""
    job, checkpoint = _open(ScoringLatency, spark, output_dir)
    messages = stream_table(spark, data_dir, "scan_messages")
    predictions = stream_table(spark, data_dir, "predictions")
    job.start(messages, predictions, checkpoint, interval).awaitTermination()
    return job.read()


def _open(
    job_class: type[Job], spark: SparkSession, output_dir: str | None, *options: object
) -> tuple[Job, str]:
    """Create a job and return it with its checkpoint path, which is in the output directory but outside any table."""
    folder = resolve_output_dir(spark, output_dir)
    return (
        job_class(spark, folder, *options),
        f"{folder}/checkpoints/{job_class.__name__}",
    )


def _score_ingested_images(
    spark: SparkSession, data_dir: str, folder: str, threshold: float
) -> DataFrame:
    """Score the images ingested into `folder` and published to its topic, using the model in `data_dir`."""
    job, checkpoint = _open(ScoringStream, spark, folder)
    images = ImageStore(spark, folder)
    labeller = stored_labeller(spark, data_dir, threshold)
    job.start(
        FolderTopic(spark, folder).stream(), images, labeller, checkpoint
    ).awaitTermination()
    return _select_scoring_results(job)


def _select_scoring_results(job: ScoringStream) -> DataFrame:
    cases = as_cases(
        job.store.predictions(), ("disease", "probability", "severity_level")
    )
    diseases = col("findings.disease").alias("diseases")
    return cases.select(
        "msg_offset", "image_index", "patient_id", diseases, *top_finding_columns()
    )


def _stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    get_existing_table(spark, data_dir, PREDICTIONS)
    return Store(spark, data_dir).follow_predictions()


def _stream_predictions_and_marks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _stream_predictions(spark, data_dir), stream_table(
        spark, data_dir, "examined_marks"
    )
