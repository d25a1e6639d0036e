"""Ingest images from all three sources into a single results store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from scanward.jobs.feed import feed_manifest
from scanward.jobs.intake import ingest_uploads, get_verdicts_table
from scanward.operators.scoring import Labeller
from scanward.sources.image_folder import ImageFolder
from scanward.sources.image_store import ImageStore, CompositeImageSource
from scanward.sources.topics import MAIN_SOURCE, Topic
from scanward.streaming.scoring import ScoringStream
from scanward.workspace import run_concurrently

UPLOAD_SOURCE, FEED_SOURCE = "upload", "feed"


@dataclass(frozen=True)
class SharedIngest:
    """Ingestion pipeline for three topics and their image storage locations.

    External systems publish messages on `topic` for images in `given_images`. The intake and feed jobs write individual
    files to `landing` and each publish to their own topic. One stream scores all three, reading images in place.

    Each step is idempotent and can run independently. A running stream consumes the messages the other steps publish.
    """

    scoring: ScoringStream
    topic: Topic
    upload_topic: Topic
    feed_topic: Topic
    given_images: ImageStore
    landing: ImageFolder

    def take_in(
        self, uploads: DataFrame, patients: DataFrame, manifest_lines: DataFrame
    ) -> None:
        """Concurrently ingest the uploads and the inbox images listed in the manifest, and publish their messages."""
        output_dir = self.scoring.store.folder
        inbox = self.given_images.read()
        run_concurrently(
            uploads.sparkSession,
            lambda: ingest_uploads(
                uploads,
                patients,
                output_dir,
                topic=self.upload_topic,
                landing=self.landing,
            ),
            lambda: feed_manifest(
                manifest_lines,
                inbox,
                output_dir,
                topic=self.feed_topic,
                landing=self.landing,
            ),
        )

    def score(
        self, labeller: Labeller, checkpoint_dir: str, interval: str | None = None
    ) -> None:
        """Score all available messages. If a trigger `interval` is given, keep running until stopped."""
        topics = {
            MAIN_SOURCE: self.topic,
            UPLOAD_SOURCE: self.upload_topic,
            FEED_SOURCE: self.feed_topic,
        }
        messages = {source: topic.stream() for source, topic in topics.items()}
        images = CompositeImageSource(self.given_images, self.landing)
        self.scoring.start(
            messages, images, labeller, checkpoint_dir, interval
        ).awaitTermination()

    def results(self) -> DataFrame:
        """Return the predictions produced from messages. `known_patient_id` is null if intake created the patient."""
        store = self.scoring.store
        new_patient_uploads = (
            get_verdicts_table(store.spark, store.folder)
            .read()
            .filter("new_patient_id IS NOT NULL")
            .select(
                lit(UPLOAD_SOURCE).alias("source"),
                col("upload_id").alias("source_id"),
                "new_patient_id",
            )
        )
        enriched = (
            store.predictions()
            .filter("source IS NOT NULL")
            .join(new_patient_uploads, ["source", "source_id"], "left")
        )
        known_id = when(isnull("new_patient_id"), col("patient_id"))
        return enriched.withColumn("known_patient_id", known_id).drop("new_patient_id")
