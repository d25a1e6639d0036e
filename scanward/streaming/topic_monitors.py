"""Streaming monitors for the scan announcement topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from scanward import schemas
from scanward.functions import clock
from scanward.functions.messages import with_message_fields
from scanward.functions.text import has_text
from scanward.sources.topics import FolderTopic
from scanward.streaming.keyed import UpsertTable
from scanward.streaming.runner import deduplicate_stream, start_stream

VISIT_GAP_SECONDS = 30 * clock.MINUTE


class HourlyIntake:
    """Upserts message counts and exact distinct image and patient counts per UTC hour into `hourly_intake`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = (
            "hour_start timestamp, message_count bigint, malformed_count bigint, image_count bigint, "
            "patient_count bigint"
        )
        self.table = UpsertTable(
            spark, output_dir, "hourly_intake", schema, key=["hour_start"]
        )

    def start(
        self, messages: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        parsed = with_message_fields(messages).withColumn(
            "hour_start", clock.hour_start(col("published_at"))
        )
        # Keep one state row per distinct value. Collecting a set per hour would grow a single state row without bound.
        field_values = parsed.unpivot(
            "hour_start", ["image_index", "patient_id"], "field", "value"
        )
        distinct_values = deduplicate_stream(
            field_values.filter(has_text(col("value")))
        )
        hourly_counts = (
            parsed.select("hour_start", "malformed")
            .unionByName(distinct_values.drop("value"), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                count("malformed").alias("message_count"),
                count_if("malformed").alias("malformed_count"),
                count_if(col("field") == "image_index").alias("image_count"),
                count_if(col("field") == "patient_id").alias("patient_count"),
            )
        )
        return start_stream(
            hourly_counts,
            self.table.append,
            checkpoint_dir,
            mode="update",
            interval=interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class FirstAnnouncements:
    """Upserts the lowest-offset message for each image into `first_announcements`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = f"image_index string, {schemas.SCAN_MESSAGES}"
        self.table = UpsertTable(
            spark, output_dir, "first_announcements", schema, key=["image_index"]
        )

    def start(
        self,
        messages: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        forward_to: FolderTopic | None = None,
    ) -> StreamingQuery:
        """Start the stream. If `forward_to` is set, also publish each image to that topic once for scoring."""

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            written = self.table.append(batch_df, tag)
            if forward_to is not None:
                forward_to.publish(
                    written.select(
                        col("image_index").alias("message_key"),
                        "published_at",
                        "payload",
                    )
                )

        first_messages = (
            with_message_fields(messages)
            .filter(has_text(col("image_index")))
            .groupBy("image_index")
            .agg(F.min(struct("msg_offset", "published_at", "payload")).alias("first"))
            .select("image_index", "first.*")
        )
        return start_stream(
            first_messages,
            write_batch,
            checkpoint_dir,
            mode="update",
            interval=interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class PatientVisits:
    """Sessionizes each patient's messages into visits, split on inactivity gaps of more than 30 minutes.

    The stream upserts the first and last message timestamps per patient and half-hour bucket into
    `patient_half_hours`. Messages in the same bucket always belong to the same visit, so visits can
    be derived from these rows alone. A late message that merges two visits requires no retraction,
    and even a heavily skewed patient id produces at most 48 rows per day.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "patient_id string, half_hour bigint, first_at timestamp, last_at timestamp, message_count bigint"
        self.table = UpsertTable(
            spark,
            output_dir,
            "patient_half_hours",
            schema,
            key=["patient_id", "half_hour"],
        )

    def start(
        self, messages: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        published_at = col("published_at")
        half_hour_buckets = (
            with_message_fields(messages)
            .filter(has_text(col("patient_id")))
            .groupBy(
                "patient_id",
                clock.period_index(published_at, VISIT_GAP_SECONDS).alias("half_hour"),
            )
            .agg(
                F.min(published_at).alias("first_at"),
                F.max(published_at).alias("last_at"),
                count("*").alias("message_count"),
            )
        )
        return start_stream(
            half_hour_buckets,
            self.table.append,
            checkpoint_dir,
            mode="update",
            interval=interval,
        )

    def read(self) -> DataFrame:
        patient_window = Window.partitionBy("patient_id").orderBy("half_hour")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(patient_window)
        )
        return (
            self.table.read()
            .withColumn("starts_visit", gap_micros > VISIT_GAP_SECONDS * 10**6)
            .withColumn("visit_no", count_if("starts_visit").over(patient_window))
            .groupBy("patient_id", "visit_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("message_count").alias("message_count"),
            )
            .drop("visit_no")
        )
