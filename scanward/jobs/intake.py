"""Upload ingestion: validate, find or create the patient, store the image and publish a message."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from scanward import schemas
from scanward.functions.messages import encode_message
from scanward.functions.text import text_or_null
from scanward.operators.bounded import anti_join_keys
from scanward.operators.registry import with_records_added
from scanward.operators.uploads import (
    is_accepted,
    build_patient_records,
    resolve_patients,
    validate_uploads,
)
from scanward.sources.image_store import ImageStore, ImageSink
from scanward.sources.store import PATIENTS, Store
from scanward.sources.tables import Table, get_table, write_table
from scanward.sources.topics import FolderTopic, Topic
from scanward.workspace import run_concurrently, materialize

HELD_BACK = "held_back"

_UPLOAD_METADATA_SCHEMA = schemas.UPLOADS.replace("file_bytes binary, ", "")
_VERDICTS_SCHEMA = (
    f"{_UPLOAD_METADATA_SCHEMA}, image_format string, status string, folder string, image_index string, outcome string, "
    "known_patient_id string, new_patient_id string"
)


@dataclass(frozen=True)
class IntakeResult:
    verdicts: DataFrame
    messages_sent: int


def ingest_uploads(
    uploads: DataFrame,
    patients: DataFrame,
    output_dir: str,
    *,
    topic: Topic | None = None,
    landing: ImageSink | None = None,
    held_back: DataFrame | None = None,
) -> IntakeResult:
    """Write `upload_verdicts` and `rejected_uploads`, register new patients, store images and publish to the topic.

    Every upload gets a validation verdict. Valid uploads whose `upload_id` is in `held_back` get the status
    'held_back' and are not processed further. Verdicts are immutable, each step adds only missing rows, and messages
    are published last, so a rerun recovers from a failure at any step.
    """
    spark = uploads.sparkSession
    landing = landing or ImageStore(spark, output_dir)
    store = Store(spark, output_dir)
    verdicts_table = get_verdicts_table(spark, output_dir)
    pending_uploads, registry = uploads, patients
    held_ids = None if held_back is None else held_back.select("upload_id")
    if is_rerun := verdicts_table.exists():
        prior_verdicts, pending_uploads = verdicts_table.read(), verdicts_table.missing(
            uploads, "upload_id"
        )
        registry = with_records_added(patients, build_patient_records(prior_verdicts))
        prior_held_ids = prior_verdicts.filter(col("status") == HELD_BACK).select(
            "upload_id"
        )
        held_ids = (
            prior_held_ids
            if held_ids is None
            else prior_held_ids.union(
                held_ids.join(prior_verdicts, "upload_id", "left_anti")
            )
        )

    # Revalidating is much cheaper than shuffling the image bytes to join them with the verdicts.
    path = concat(lit(landing.landed_root), "folder", lit("/"), "image_index")
    valid_uploads = validate_uploads(
        uploads if held_ids is None else anti_join_keys(uploads, held_ids)
    ).filter(is_accepted())
    run_concurrently(
        spark,
        lambda: verdicts_table.append(
            _validate_uploads(pending_uploads, registry, held_ids)
        ),
        lambda: landing.land(
            valid_uploads.select(path.alias("file_path"), "file_bytes"), again=False
        ),
        lambda: store.start_with(PATIENTS, patients),
    )

    all_verdicts = verdicts_table.read()
    verdicts = (
        all_verdicts.join(uploads, "upload_id", "left_semi")
        if is_rerun
        else all_verdicts
    )
    rejected = all_verdicts.filter(~is_accepted()).select(
        *schemas.column_names(_UPLOAD_METADATA_SCHEMA), col("status").alias("reason")
    )
    run_concurrently(
        spark,
        lambda: write_table(rejected, output_dir, "rejected_uploads"),
        lambda: store.record_patients(build_patient_records(all_verdicts)),
    )
    messages = _build_messages(
        verdicts.filter(is_accepted()).withColumn("hdfs_path", path)
    )
    return IntakeResult(
        verdicts, (topic or FolderTopic(spark, output_dir)).publish(messages)
    )


def get_verdicts_table(spark: SparkSession, output_dir: str) -> Table:
    return get_table(spark, output_dir, "upload_verdicts", _VERDICTS_SCHEMA)


def register_named_patients(
    uploads: DataFrame, patients: DataFrame, output_dir: str
) -> DataFrame:
    """Resolve patients for name-only uploads, including invalid uploads, and write `new_patients`."""
    resolutions = write_table(
        resolve_patients(uploads, patients), output_dir, "patient_resolutions"
    )
    write_table(
        build_patient_records(resolutions.join(uploads, "upload_id")),
        output_dir,
        "new_patients",
    )
    return resolutions


def _validate_uploads(
    uploads: DataFrame, patients: DataFrame, held_back: DataFrame | None
) -> DataFrame:
    validated = validate_uploads(uploads).drop("file_bytes")
    if held_back is not None:
        held_flags = (
            held_back.select("upload_id").distinct().withColumn("is_held", lit(True))
        )
        validated = (
            validated.join(held_flags, "upload_id", "left")
            .withColumn(
                "status",
                when(col("is_held") & is_accepted(), HELD_BACK).otherwise(
                    col("status")
                ),
            )
            .withColumns(
                {
                    name: when(is_accepted(), col(name))
                    for name in ("folder", "image_index")
                }
            )
        )
    validated = materialize(validated)
    resolved = validated.join(
        resolve_patients(validated.filter(is_accepted()), patients), "upload_id", "left"
    )
    known_id = when(
        is_accepted(), coalesce(text_or_null(col("patient_id")), "matched_patient_id")
    )
    return resolved.withColumn("known_patient_id", known_id).select(
        *schemas.column_names(_VERDICTS_SCHEMA)
    )


def _build_messages(accepted: DataFrame) -> DataFrame:
    enriched = accepted.withColumns(
        {
            "patient_id": coalesce("known_patient_id", "new_patient_id"),
            "follow_up": coalesce("follow_up", lit(0)),
        }
    )
    return enriched.select(
        col("image_index").alias("message_key"),
        col("upload_id").alias("source_id"),
        col("received_at").alias("published_at"),
        encode_message({"timestamp": col("received_at")}).alias("payload"),
    )
