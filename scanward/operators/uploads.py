"""Upload validation and patient identity resolution."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    format_string,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from scanward.functions import paths
from scanward.functions.clock import make_object_id
from scanward.functions.demographics import is_invalid_age, is_invalid_sex
from scanward.functions.image_headers import parse_image_header
from scanward.functions.json_text import with_column_once
from scanward.functions.text import has_text, name_key, text_or_null
from scanward.operators.images import MAX_FILE_BYTES, MIN_SIDE_PIXELS, byte_length
from scanward.operators.ordering import scan_in_order
from scanward.operators.skew import find_hot_keys, salted_join
from scanward.workspace import materialize

# The content type and file extensions for each accepted format.
FORMATS = {"png": ("image/png", (".png",)), "jpeg": ("image/jpeg", (".jpg", ".jpeg"))}

ACCEPTED = "accepted"
PATIENT_ID_DIGITS = 11
# The clinic's note for records created during intake. Vietnamese for "created automatically on upload".
AUTO_CREATED_NOTE = "Tự động tạo khi upload"


def with_header(uploads: DataFrame) -> DataFrame:
    """Add the `image_format`, `width` and `height` parsed from each file's header."""
    with_struct = with_column_once(
        uploads, "_header", parse_image_header(col("file_bytes"))
    )
    return with_struct.select(*uploads.columns, "_header.*")


def compare_declared_formats(uploads: DataFrame) -> DataFrame:
    """Detect each file's format and check that both its extension and its content type match."""
    format_matches = lit(False)
    for image_format, (content_type, extensions) in FORMATS.items():
        format_matches |= (
            (col("image_format") == image_format)
            & (col("content_type") == content_type)
            & col("extension").isin(*extensions)
        )
    return (
        with_header(uploads)
        .withColumn("extension", lower(paths.extension(col("file_name"))))
        .withColumn("declared_right", coalesce(format_matches, lit(False)))
        .select(
            "upload_id",
            "image_format",
            "width",
            "height",
            "extension",
            "declared_right",
        )
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add the header fields, `status` (the first failed check or 'accepted') and the destination of accepted uploads.

    The new `image_index` is formatted as a UUID but derived from the upload, so it is deterministic across retries.
    """
    content_types = [content_type for content_type, _ in FORMATS.values()]
    status = (
        when(is_invalid_age(col("patient_age")), "age")
        .when(col("follow_up") < 0, "follow_up")
        .when(~has_text(col("patient_id")) & ~has_text(col("patient_name")), "identity")
        .when(is_invalid_sex(col("patient_sex")), "sex")
        .when(byte_length() > MAX_FILE_BYTES, "size")
        .when(~paths.has_image_extension(col("file_name")), "extension")
        .when(
            col("content_type").isNull() | ~col("content_type").isin(content_types),
            "content_type",
        )
        .when(col("image_format") == "none", "unreadable")
        .when(least("width", "height") < MIN_SIDE_PIXELS, "dimensions")
        .otherwise(ACCEPTED)
    )
    digest = sha2(concat_ws("@", "upload_id", unix_micros("received_at")), 256)
    stem = regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    return (
        with_header(uploads)
        .withColumn("status", status)
        .withColumns(
            {
                "folder": when(
                    is_accepted(), paths.timestamped_batch_folder(col("received_at"))
                ),
                "image_index": when(
                    is_accepted(), concat(stem, paths.extension(col("file_name")))
                ),
            }
        )
    )


def is_accepted() -> Column:
    return col("status") == ACCEPTED


def resolve_patients(
    uploads: DataFrame, patients: DataFrame, id_digits: int = PATIENT_ID_DIGITS
) -> DataFrame:
    """Match uploads that have a name but no patient id to a registered patient by name, or assign a new id.

    `outcome` is 'matched' (using the oldest record; `candidates` above 1 means the name is ambiguous),
    'created' for the earliest upload of an unmatched name, or 'reused' for later uploads of that name.
    """
    normalized_name = name_key(col("patient_name")).alias("name")
    without_id = uploads.filter(
        ~has_text(col("patient_id")) & has_text(col("patient_name"))
    )
    without_id = without_id.select("upload_id", "received_at", normalized_name)
    patients_by_name = patients.groupBy(normalized_name).agg(
        count_distinct("patient_id").alias("candidates"),
        min_by("patient_id", "record_id").alias("matched_patient_id"),
    )
    names = materialize(
        without_id.groupBy("name")
        .agg(
            F.min(struct("received_at", "upload_id"))["upload_id"].alias("first_upload")
        )
        .join(patients_by_name, "name", "left")
    )
    is_unmatched = col("matched_patient_id").isNull()
    existing_ids = patients.select("patient_id").unionByName(
        uploads.select("patient_id")
    )
    names = names.join(
        _generate_patient_ids(names.filter(is_unmatched), existing_ids, id_digits),
        "name",
        "left",
    )

    outcome = when(~is_unmatched, "matched").when(
        col("upload_id") == col("first_upload"), "created"
    )
    return salted_join(
        without_id, names, "name", spread_by="upload_id", how="inner"
    ).select(
        "upload_id",
        outcome.otherwise("reused").alias("outcome"),
        coalesce("candidates", lit(0)).alias("candidates"),
        "matched_patient_id",
        "new_patient_id",
    )


def find_duplicate_uploads(uploads: DataFrame, patients: DataFrame) -> DataFrame:
    """Find accepted uploads with the same patient and file content as an earlier one.

    Each duplicate is returned with the original upload's id and its `repeat_no`. Patients are identified by the
    provided id, falling back to the oldest registered patient with the same name, then to the name itself. Files are
    compared by SHA-256 digest to avoid shuffling their contents.
    """
    provided_id = text_or_null(col("patient_id"))
    normalized_name = name_key(col("patient_name"))
    accepted = materialize(
        validate_uploads(uploads)
        .filter(is_accepted())
        .select(
            "upload_id",
            "received_at",
            provided_id.alias("given_id"),
            when(provided_id.isNull(), normalized_name).alias("name"),
            sha2("file_bytes", 256).alias("digest"),
        )
    )
    patients_by_name = patients.groupBy(normalized_name.alias("name")).agg(
        min_by("patient_id", "record_id").alias("registered_id")
    )
    known_id = coalesce("given_id", "registered_id")
    dedup_key = struct(
        known_id.alias("known_patient_id"),
        when(known_id.isNull(), col("name")).alias("name"),
        "digest",
    )
    keyed_uploads = materialize(
        salted_join(accepted, patients_by_name, "name", spread_by="upload_id").select(
            "upload_id", "received_at", dedup_key.alias("submission")
        )
    )

    order_cols = ["received_at", "upload_id"]
    hot_keys = find_hot_keys(keyed_uploads, "submission")
    originals = keyed_uploads.groupBy("submission").agg(
        F.min(struct(*order_cols))["upload_id"].alias("original_upload_id")
    )
    with_originals = salted_join(
        keyed_uploads,
        originals,
        "submission",
        spread_by="upload_id",
        how="inner",
        hot=hot_keys,
    )
    duplicates = scan_in_order(
        with_originals.filter("upload_id != original_upload_id"),
        group=["submission"],
        order=order_cols,
        running={"repeat_no": lit(1)},
        hot=hot_keys,
    )
    return duplicates.select(
        "upload_id",
        "original_upload_id",
        "repeat_no",
        "submission.known_patient_id",
        "received_at",
    )


def build_patient_records(resolved_uploads: DataFrame) -> DataFrame:
    """Build a patient registry record from the form fields of each upload with the outcome 'created'."""
    return resolved_uploads.filter(col("outcome") == "created").select(
        make_object_id(col("received_at"), xxhash64("upload_id")).alias("record_id"),
        col("new_patient_id").alias("patient_id"),
        "patient_name",
        "patient_age",
        "patient_sex",
        lit("").alias("phone"),
        lit("").alias("address"),
        lit(AUTO_CREATED_NOTE).alias("notes"),
        col("received_at").alias("created_at"),
    )


def _generate_patient_ids(
    names: DataFrame, existing_ids: DataFrame, id_digits: int
) -> DataFrame:
    """Generate a unique, unused `new_patient_id` for each `name`.

    Ids are derived from a hash of the name and the attempt number. Collisions are expected among many millions
    of names, so names left without an id are retried.
    """
    pending_names, assigned_ids = names, None
    for attempt in itertools.count():
        id_number = pmod(xxhash64("name", lit(attempt)), lit(10**id_digits))
        candidate_ids = pending_names.select(
            "name", format_string(f"P%0{id_digits}d", id_number).alias("patient_id")
        )
        unique_ids = candidate_ids.groupBy("patient_id").agg(
            F.min("name").alias("name")
        )
        unique_ids = unique_ids.join(existing_ids.distinct(), "patient_id", "left_anti")
        if assigned_ids is not None:
            unique_ids = assigned_ids.unionByName(
                unique_ids.join(assigned_ids, "patient_id", "left_anti")
            )
        assigned_ids = materialize(unique_ids)
        pending_names = names.join(assigned_ids, "name", "left_anti")
        if pending_names.isEmpty():
            return assigned_ids.withColumnRenamed("patient_id", "new_patient_id")
