"""Plans for the image store and the captions that reference its images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scanward.jobs import exports
from scanward.operators import captions, images
from scanward.sources.image_folder import ImageFolder
from scanward.sources.image_store import read_images
from scanward.sources.tables import read_table
from scanward.workspace import resolve_output_dir


def store_listing(
    spark: SparkSession, data_dir: str, *, image_folder: str | None = None
) -> DataFrame:
    """Summarize the image store, or the individual files under `image_folder`, by folder."""
    files = (
        ImageFolder(spark, image_folder).listing(spark)
        if image_folder
        else read_images(spark, data_dir)
    )
    return images.summarize_folders(files)


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored file to detect corrupt and undersized images."""
    return images.scan_files(read_images(spark, data_dir))


def image_preprocess(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every image in the scorer's input format and return its digest and brightness."""
    files = read_images(spark, data_dir)
    return exports.prepare_images(files, resolve_output_dir(spark, output_dir)).drop(
        "pixels"
    )


def image_lookup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export every image referenced by a prediction and report which ones cannot be served."""
    return exports.fetch_predicted_images(
        read_table(spark, data_dir, "predictions"),
        read_images(spark, data_dir),
        resolve_output_dir(spark, output_dir),
    ).drop("file_bytes")


def named_image_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str],
    output_dir: str | None = None
) -> DataFrame:
    """Export the named images and return each one's prediction, or the reason it cannot be served."""
    fetched_images = exports.fetch_named_images(
        read_table(spark, data_dir, "predictions"),
        read_images(spark, data_dir),
        [names] if isinstance(names, str) else names,
        resolve_output_dir(spark, output_dir),
    )
    prediction_cols = (
        "prediction_id",
        "patient_id",
        "patient_name",
        "patient_age",
        "predicted_label",
    )
    return fetched_images.select(
        "image_index", "status", *prediction_cols, "byte_length", "content_sha256"
    )


def caption_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile the fields and types in the caption file."""
    return exports.profile_captions(
        read_table(spark, data_dir, "caption_lines"),
        resolve_output_dir(spark, output_dir),
    )


def caption_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caption with the size of its image, or the reason the image cannot be opened."""
    lines = read_table(spark, data_dir, "caption_lines")
    return captions.join_with_images(lines, read_images(spark, data_dir))
