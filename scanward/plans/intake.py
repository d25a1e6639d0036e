"""Plans for image ingestion: upload forms, the manifest feed and their messages."""

from pyspark.sql import DataFrame, SparkSession

from scanward.functions.messages import MESSAGE_COLUMNS
from scanward.jobs import exports, feed, intake
from scanward.operators import manifest, uploads
from scanward.sources.image_store import read_images
from scanward.sources.tables import read_table, write_table
from scanward.sources.topics import Topic, open_topic
from scanward.workspace import resolve_output_dir


def upload_image_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's detected format and dimensions, and whether the declared format matches."""
    return uploads.compare_declared_formats(read_table(spark, data_dir, "uploads"))


def upload_patient_resolution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find or create the patient for each upload that has a name but no patient id."""
    return intake.register_named_patients(
        *_read_uploads_and_patients(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    )


def double_submissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List duplicate uploads (same file and patient as an earlier one) so that intake can skip them."""
    duplicates = uploads.find_duplicate_uploads(
        *_read_uploads_and_patients(spark, data_dir)
    )
    return write_table(
        duplicates, resolve_output_dir(spark, output_dir), "double_submissions"
    )


def upload_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_back: bool = False,
    topic: str | Topic | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate all uploads, register new patients, store the images and publish their messages.

    With `hold_back`, the `double_submissions` get the status 'held_back' and are neither stored nor published.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    result = intake.ingest_uploads(
        *_read_uploads_and_patients(spark, data_dir),
        target_dir,
        topic=open_topic(spark, topic, target_dir),
        held_back=(
            double_submissions(spark, data_dir, output_dir=target_dir)
            if hold_back
            else None
        ),
    )
    return result.verdicts.select(
        "upload_id",
        "status",
        "known_patient_id",
        "new_patient_id",
        "folder",
        "image_index",
    )


def manifest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's manifest into typed columns."""
    return manifest.parse_manifest(read_table(spark, data_dir, "manifest_lines"))


def manifest_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = manifest.BATCH_SIZE,
    topic: str | Topic | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the manifest's images and publish their messages in numbered batches, returning the lines sent."""
    target_dir = resolve_output_dir(spark, output_dir)
    result = feed.feed_manifest(
        read_table(spark, data_dir, "manifest_lines"),
        read_images(spark, data_dir),
        target_dir,
        topic=open_topic(spark, topic, target_dir),
        batch_size=batch_size,
    )
    return result.sent_lines.select(
        "line_no", "batch_no", "image_index", "patient_id", "landed_path", "byte_length"
    )


def message_parse(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the topic's messages into typed columns; malformed ones are also copied to a quarantine table."""
    messages = read_table(spark, data_dir, "scan_messages")
    parsed = exports.quarantine_messages(
        messages, resolve_output_dir(spark, output_dir)
    )
    return parsed.select("msg_offset", "malformed", *MESSAGE_COLUMNS)


def _read_uploads_and_patients(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "patients"
    )
