"""Table-backed image storage. See `image_folder` for images stored as individual files."""

import functools
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, octet_length

from scanward.functions.paths import LANDING_ROOT
from scanward.operators.bounded import anti_join_keys
from scanward.sources.tables import get_table


class ImageSource(Protocol):
    def files_for(self, announcements: DataFrame) -> DataFrame:
        """Return a snapshot of `image_files` rows that includes every existing file referenced by `hdfs_path`."""


class ImageSink(Protocol):
    """Destination for new images, whose paths start with `landed_root`."""

    landed_root: str

    def land(self, files: DataFrame, *, again: bool = True) -> DataFrame:
        """Store `file_bytes` under each unique `file_path`, and return the stored paths with their `byte_length`.

        A file replaces any existing file with the same path. If `again` is False, existing paths are skipped instead.
        """


class ImageStore:
    """Stores each image file as a table row to avoid the small files problem with billions of images."""

    def __init__(
        self, spark: SparkSession, folder: str, landed_root: str = LANDING_ROOT
    ):
        self.table = get_table(spark, folder, "image_files")
        self.landed_root = landed_root

    def land(self, files: DataFrame, *, again: bool = True) -> DataFrame:
        files = files if again else self.table.missing(files, "file_path")
        return self._append(files.withColumn("modified_at", current_timestamp()))

    def take_over(self, files: DataFrame) -> None:
        """Import the `image_files` rows whose (`file_path`, `modified_at`) key is not already stored."""
        self._append(self.table.missing(files, "file_path", "modified_at"))

    def files_for(self, announcements: DataFrame) -> DataFrame:
        """Return all stored versions of all files. Scoring filters the scan and selects the latest version."""
        return self.table.read()

    def read(self) -> DataFrame:
        """Return the latest row per path. Stale versions are identified without shuffling the image bytes."""
        versions = self.table.read()
        if len(self.table.tags()) < 2:
            return versions
        latest_ts = F.max("modified_at").over(Window.partitionBy("file_path"))
        stale = versions.select(
            "file_path", "modified_at", latest_ts.alias("newest")
        ).filter("modified_at < newest")
        return anti_join_keys(versions, stale.drop("newest"))

    def _append(self, files: DataFrame) -> DataFrame:
        """Append files with their `byte_length`, sorted by path so that lookups can skip unrelated Parquet pages."""
        byte_length = octet_length("file_bytes").cast("bigint").alias("byte_length")
        df = files.select("file_path", "modified_at", "file_bytes", byte_length)
        return self.table.append(df.sortWithinPartitions("file_path"))


class CompositeImageSource:
    """Looks up each image in all `sources`. If several contain the same path, the latest file takes precedence."""

    def __init__(self, *sources: ImageSource):
        self.sources = sources

    def files_for(self, announcements: DataFrame) -> DataFrame:
        source_dfs = [source.files_for(announcements) for source in self.sources]
        return functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of every file in a data folder's image store."""
    store = ImageStore(spark, folder)
    if not store.table.exists():
        raise FileNotFoundError(f"no table at {store.table.path}")
    return store.read()
