"""Extract image metadata, scorer input and folder summaries from stored files."""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, octet_length

from scanward.functions import paths
from scanward.imaging import pixels
from scanward.operators.decoding import measure_images

MAX_FILE_BYTES = 10 * 1024 * 1024
MIN_SIDE_PIXELS = pixels.IMAGE_SIZE


def scan_files(files: DataFrame, requested_paths: DataFrame | None = None) -> DataFrame:
    """Return each file's size, channels and sample sum, and whether it is `decodable` and `usable` for scoring."""

    def extract_metadata(image: pixels.DecodedImage) -> dict[str, object]:
        return {
            name: getattr(image, name)
            for name in ("width", "height", "channels", "sample_sum")
        }

    files_with_size = files.select(
        "file_path", byte_length().alias("byte_length"), "file_bytes"
    )
    metadata = measure_images(
        files_with_size,
        extract_metadata,
        "width int, height int, channels int, sample_sum bigint",
        requested_paths,
    )
    is_usable = (least("width", "height") >= MIN_SIDE_PIXELS) & (
        col("byte_length") <= MAX_FILE_BYTES
    )
    return metadata.fillna(-1, ["width", "height", "channels"]).select(
        "file_path",
        "byte_length",
        col("decode_error").isNull().alias("decodable"),
        "width",
        "height",
        "channels",
        is_usable.alias("usable"),
        "sample_sum",
    )


def preprocess_files(files: DataFrame) -> DataFrame:
    """Return the scorer's input as 8-bit grayscale `pixels`, with its digest and min, max and mean scaled to 0..1."""

    def preprocess_image(image: pixels.DecodedImage) -> dict[str, object]:
        prepared = image.prepared
        pixel_bytes = prepared.tobytes()
        return {
            "pixels": pixel_bytes,
            "pixels_sha256": hashlib.sha256(pixel_bytes).hexdigest(),
            "min_value": prepared.min() / 255,
            "max_value": prepared.max() / 255,
            "mean_value": prepared.sum(dtype=np.uint32) / (prepared.size * 255),
        }

    schema = "pixels binary, pixels_sha256 string, min_value double, max_value double, mean_value double"
    return measure_images(
        files.select("file_path", "file_bytes"), preprocess_image, schema
    )


def extract_features(
    files: DataFrame, requested_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the 64 grid `features` from each decodable image."""

    def compute_features(image: pixels.DecodedImage) -> dict[str, object]:
        return {"features": pixels.grid_features(image.prepared)}

    measured = measure_images(
        files.select("file_path", "file_bytes"),
        compute_features,
        "features array<double>",
        requested_paths,
    )
    return measured.filter(col("decode_error").isNull()).drop("decode_error")


def summarize_folders(files: DataFrame) -> DataFrame:
    """Aggregate file counts, total size and last modification time for each folder that directly contains files."""
    path = col("file_path")
    return files.groupBy(paths.parent_folder(path).alias("folder")).agg(
        count("*").alias("file_count"),
        count_if(paths.has_image_extension(paths.file_name(path))).alias("image_count"),
        F.sum("byte_length" if "byte_length" in files.columns else byte_length()).alias(
            "total_bytes"
        ),
        F.min(paths.file_name(path)).alias("first_name"),
        F.max("modified_at").alias("last_modified"),
    )


def byte_length() -> Column:
    return octet_length("file_bytes").cast("bigint")
