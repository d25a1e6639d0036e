"""Tables stored as plain Parquet directories. Data is never overwritten, and jobs are safe to rerun.

Append-only tables have one `batch=<tag>` directory per write. A write checks only its own directory, so its cost does
not grow with the table, and it is skipped if that directory exists. Full-refresh tables have one `run=<time>`
directory per run, and readers use the latest one.

Writes are staged in a hidden directory and committed by renaming it, which requires a file system with atomic renames,
such as HDFS. Parquet files and directories from external writers can also be read and streamed.
"""

import uuid
from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from scanward import schemas
from scanward.functions.json_text import create_literal_df
from scanward.operators import changes
from scanward.operators.bounded import anti_join_keys
from scanward.sources.filesystem import Folder, escape_glob

STREAM_BATCH_BYTES = 64 * 1024**3

_BATCH, _RUN = "batch", "run"
_COMPACTION_MARKER_GLOB = "_merged/*/tags/_SUCCESS"
# By default Parquet checks its buffer size only every 100 to 10,000 rows, which can be gigabytes of images.
# Predicate pushdown skips whole pages of the filtered column, so the row count per page is limited too.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.page.row.count.limit": "32",
}


class Table:
    """A Parquet table at `path`, written with the given writer `options`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        **options: object,
    ):
        self.spark = spark
        self.schema = schema
        self.options = options
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def exists(self) -> bool:
        return self.folder.is_file() or self.folder.has("[^_.]*")

    def tags(self) -> set[str]:
        return {name.partition("=")[2] for name in self.folder.names(f"{_BATCH}=*")}

    def has_batch(self, tag: str) -> bool:
        return self.folder.has(escape_glob(f"{_BATCH}={tag}"))

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if runs := self.folder.names(f"{_RUN}=*"):
            return self._load(runs[-1:])
        if self.folder.has(_COMPACTION_MARKER_GLOB):
            return self._read_merged(self.tags())
        return self._load([""] if self.exists() else [])

    def read_batches(self, tags: Collection[str]) -> DataFrame:
        return self._load([f"{_BATCH}={tag}" for tag in tags])

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows, limited to `max_files` files or `STREAM_BATCH_BYTES` per trigger."""
        if self.folder.has(f"_staging-{_RUN}"):
            raise ValueError(
                f"{self.path} is written anew by every run, so it cannot be followed"
            )
        rate_limit = (
            {"maxFilesPerTrigger": max_files}
            if max_files
            else {"maxBytesPerTrigger": STREAM_BATCH_BYTES}
        )
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limit
        )
        return reader.parquet(
            escape_glob(self.path) + (f"/{_BATCH}=*" if self._takes(_BATCH) else "")
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` unless a batch with this `tag` already exists, and return the batch read back from storage."""
        batch_dir = f"{_BATCH}={tag or uuid.uuid4().hex}"
        if not self.folder.has(escape_glob(batch_dir)):
            self.folder.rename(self._stage(df, _BATCH), batch_dir)
        return self._load([batch_dir], df.schema)

    def append_any(self, df: DataFrame, tag: str | None = None) -> int:
        """Append `df` as a new batch if it is non-empty, and return its row count."""
        observation = Observation()
        staging_dir = self._stage(
            df.observe(observation, count("*").alias("rows")), _BATCH
        )
        if observation.get["rows"]:
            self.folder.rename(staging_dir, f"{_BATCH}={tag or uuid.uuid4().hex}")
        return observation.get["rows"]

    def missing(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. Only keys are shuffled unless very many match."""
        if not self.exists():
            return df
        return anti_join_keys(
            df,
            df.select(*key_columns).join(self.read(), list(key_columns), "left_semi"),
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the rows read back from storage."""
        staging_dir = self._stage(df, _RUN)
        run_dir = f"{_RUN}={_format_utc_now()}"
        self.folder.rename(staging_dir, run_dir)
        return self._load([run_dir], df.schema)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Copy existing batches into a few large files that `read` then uses instead. Safe with concurrent writes."""
        if len(tags := self.tags()) > 1:
            compacted_path = f"{self.path}/_merged/{_format_utc_now()}"
            transform(self._read_merged(tags)).write.options(**self.options).parquet(
                f"{compacted_path}/rows"
            )
            self.spark.createDataFrame(sorted(tags), "string").write.text(
                f"{compacted_path}/tags"
            )

    def _read_merged(self, tags: set[str]) -> DataFrame:
        for success_marker in self.folder.names(_COMPACTION_MARKER_GLOB)[-1:]:
            subdir = success_marker.rsplit("/", 2)[0]
            compacted = {
                tag
                for (tag,) in self.spark.read.text(
                    escape_glob(f"{self.path}/{subdir}/tags")
                ).collect()
            }
            return self._load(
                [f"{subdir}/rows", *(f"{_BATCH}={tag}" for tag in tags - compacted)]
            )
        return self.read_batches(tags)

    def _load(
        self, relative_paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        if not relative_paths and not self.schema:
            raise FileNotFoundError(f"no table at {self.path}")
        if not relative_paths:
            return create_literal_df(self.spark, [], self.schema)
        paths = [
            escape_glob(f"{self.path}/{relative_path}".rstrip("/"))
            for relative_path in relative_paths
        ]
        return self.spark.read.load(
            paths, "parquet", schema or self.schema, recursiveFileLookup=True
        )

    def _takes(self, layout: str) -> bool:
        return self.folder.has(f"_staging-{layout}") or not self.exists()

    def _stage(self, df: DataFrame, layout: str) -> str:
        if not self._takes(layout):
            raise ValueError(
                f"{self.path} holds files of another writer; choose a new folder"
            )
        subdir = f"_staging-{layout}/{uuid.uuid4().hex}"
        has_binary = any(column_type == "binary" for _, column_type in df.dtypes)
        df.write.options(
            **(_LARGE_ROW_OPTIONS if has_binary else {}), **self.options
        ).parquet(f"{self.path}/{subdir}")
        return subdir


def get_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    **options: object,
) -> Table:
    """Return the table at `<folder>/<name>.parquet`. Jobs also write this layout, so their output is valid input."""
    return Table(
        spark,
        f"{folder.rstrip('/')}/{name}.parquet",
        schema or schemas.TABLE_SCHEMAS.get(name),
        **options,
    )


def get_existing_table(spark: SparkSession, folder: str, name: str) -> Table:
    table = get_table(spark, folder, name)
    if not table.exists():
        raise FileNotFoundError(f"no table at {table.path}")
    return table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data folder, applying the folder's change log for predictions and patients."""
    df = get_existing_table(spark, folder, name).read()
    if (spec := changes.CHANGE_LOGS.get(name)) and (
        log := get_table(spark, folder, spec.name, spec.schema)
    ).exists():
        return spec.apply(df, log.read()).select(*df.columns)
    return df


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return get_existing_table(spark, folder, name).stream()


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the contents of a table in `folder` with `df` and return the rows read back from storage."""
    return get_table(df.sparkSession, folder, name).replace(df)


def _format_utc_now() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
