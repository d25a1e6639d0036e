"""Export jobs that derive tables from images, raw model outputs, messages or captions for downstream consumers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from scanward.functions.json_text import create_literal_df, to_json_with_nulls
from scanward.functions.messages import with_message_fields
from scanward.functions.paths import store_path
from scanward.operators import captions, images
from scanward.operators.narrowing import KeyFilter
from scanward.operators.outputs import with_output_findings
from scanward.operators.scorers import OutputClass
from scanward.operators.scoring import TRIAGE_THRESHOLD, Labeller
from scanward.operators.search import get_first_per_image, find_by_images
from scanward.operators.severity import Grade
from scanward.operators.skew import find_hot_keys, salted_join
from scanward.sources.tables import write_table
from scanward.workspace import run_concurrently, materialize


def label_images(files: DataFrame, labeller: Labeller, output_dir: str) -> DataFrame:
    """Score every file and write `image_labels`: typed `findings` and their `label_json`."""
    labelled = labeller.label_files(files).withColumn(
        "label_json", to_json_with_nulls(col("findings"))
    )
    return write_table(labelled, output_dir, "image_labels")


def label_outputs(
    outputs: DataFrame,
    classes: Sequence[OutputClass],
    grades: Mapping[str, Grade],
    output_dir: str,
    threshold: float = TRIAGE_THRESHOLD,
) -> DataFrame:
    """Grade stored model outputs and write `output_labels`: typed `findings` and their `label_json`."""
    labelled = with_output_findings(outputs, classes, grades, threshold).select(
        "output_id",
        "image_index",
        "findings",
        to_json_with_nulls(col("findings")).alias("label_json"),
    )
    return write_table(labelled, output_dir, "output_labels")


def prepare_images(files: DataFrame, output_dir: str) -> DataFrame:
    """Preprocess every file for scoring into `prepared_images`, and list decode failures in `undecodable_files`."""
    preprocessed = write_table(
        images.preprocess_files(files), output_dir, "prepared_images"
    )
    is_decoded = col("decode_error").isNull()
    write_table(
        preprocessed.filter(~is_decoded).select("file_path", "decode_error"),
        output_dir,
        "undecodable_files",
    )
    return preprocessed.filter(is_decoded).drop("decode_error")


def fetch_predicted_images(
    predictions: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Write `predicted_images` with the file and fetch status for the first prediction of each image name."""
    with_paths = predictions.select(
        "image_index", "prediction_id", store_path(col("hdfs_path")).alias("file_path")
    )
    fetched = salted_join(
        get_first_per_image(with_paths),
        files.select("file_path", "file_bytes"),
        "file_path",
        spread_by="image_index",
        hot=find_hot_keys(with_paths, "file_path"),
        heavy=True,
    )
    return write_table(
        _with_fetch_status(fetched.select("image_index", "file_path", "file_bytes")),
        output_dir,
        "predicted_images",
    )


def fetch_named_images(
    predictions: DataFrame, files: DataFrame, names: Sequence[str], output_dir: str
) -> DataFrame:
    """Write `named_images` with the first prediction, file and fetch status for each name in a small list.

    The name and path filters are pushed down to the scans. Stores written by this library have Bloom filters on
    image names, so only matching row groups are read.
    """
    first_predictions = materialize(
        find_by_images(predictions, names).withColumn(
            "file_path", store_path(col("hdfs_path"))
        )
    )
    matching_files = KeyFilter(first_predictions, "file_path").narrow(
        files.select("file_path", "file_bytes")
    )
    requested = create_literal_df(
        predictions.sparkSession,
        [{"image_index": name} for name in set(names)],
        "image_index string",
    )
    fetched = _with_fetch_status(
        requested.join(first_predictions, "image_index", "left").join(
            matching_files, "file_path", "left"
        )
    )
    status = when(col("prediction_id").isNull(), "not_found").otherwise(col("status"))
    return write_table(fetched.withColumn("status", status), output_dir, "named_images")


def quarantine_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Parse topic messages and write the malformed ones, unmodified, to `malformed_messages`."""
    parsed = with_message_fields(messages)
    write_table(
        parsed.filter("malformed").select(*messages.columns),
        output_dir,
        "malformed_messages",
    )
    return parsed


def profile_captions(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the inferred `caption_schema` and return the profile of the top-level fields."""
    profile, _ = run_concurrently(
        lines.sparkSession,
        lambda: captions.profile_fields(lines),
        lambda: write_table(captions.infer_schema(lines), output_dir, "caption_schema"),
    )
    return profile


def _with_fetch_status(fetched: DataFrame) -> DataFrame:
    """Derive `status` from `file_path` and `file_bytes`. Length, hash and bytes are null unless it is 'found'."""
    is_found = images.byte_length() > 0
    status = (
        when(col("file_path").isNull(), "no_path")
        .when(col("file_bytes").isNull(), "no_file")
        .when(is_found, "found")
        .otherwise("empty_file")
    )
    return fetched.withColumns(
        {
            "status": status,
            "byte_length": when(is_found, images.byte_length()),
            "content_sha256": when(is_found, sha2("file_bytes", 256)),
            "file_bytes": when(is_found, col("file_bytes")),
        }
    )
