"""Images stored as individual files in a directory, on a file system that Arrow can access from every executor.

Spark's built-in file sources collect the full file listing on the driver and skip empty files. Here, tasks list,
read and write the files, and paths are only passed around as DataFrame rows.
"""

import functools
import math
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanward import schemas
from scanward.functions.json_text import create_literal_df
from scanward.functions.paths import store_path
from scanward.sources.filesystem import Folder
from scanward.workspace import materialize, materialize_counting

BYTES_PER_TASK = 128 * 1024 * 1024

_LISTING_SCHEMA = (
    "file_path string, modified_at timestamp, byte_length bigint, is_folder boolean"
)
_FILE_CONTENT_SCHEMA = f"{schemas.IMAGE_FILES}, byte_length bigint, file_uri string"
_WRITTEN_FILES_SCHEMA = "file_path string, byte_length bigint"
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 8 * 1024 * 1024
# Paths that Spark's readers either skip or fail to parse.
_UNREADABLE_BY_SPARK = re.compile(r":|/[_.][^/]*$|\._COPYING_$")


class ImageFolder:
    """Read and write image files under `folder`, such as hdfs://host:9000/imaging/images.

    Messages reference a file by its path on that file system or, if the directory was moved, by its path under
    `mounted_at`. Any other path is treated as missing.
    """

    def __init__(self, spark: SparkSession, folder: str, mounted_at: str | None = None):
        self.uri = Folder(spark, folder).uri()
        self._root = unquote(urlsplit(self.uri).path).rstrip("/") + "/"
        self.landed_root = (
            self._root if mounted_at is None else mounted_at.rstrip("/") + "/"
        )

    def files_for(self, messages: DataFrame) -> DataFrame:
        """Read only the files referenced by `messages`, without listing the directory. `file_uri` is their location."""
        paths = messages.select(store_path(col("hdfs_path")).alias("file_path"))
        paths_under_root = paths.where(
            col("file_path").startswith(self.landed_root)
        ).distinct()
        return _map_partitions_batched(
            _repartition_paths(paths_under_root), self._open, _FILE_CONTENT_SCHEMA
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return `file_path`, `modified_at` and `byte_length` of all files, including empty ones, without opening them.

        Directories at each depth are listed in parallel. Names that begin with a dot or an underscore are skipped.
        """
        folders = create_literal_df(
            spark, [{"file_path": self.landed_root}], "file_path string"
        )
        listings = []
        while True:
            level_listing = _map_partitions_batched(
                _repartition_paths(folders), self._list, _LISTING_SCHEMA
            )
            entries, counts = materialize_counting(
                level_listing, folders=col("is_folder")
            )
            listings.append(entries.where("NOT is_folder").drop("is_folder"))
            if not counts["folders"]:
                return functools.reduce(DataFrame.union, listings)
            folders = entries.where("is_folder").select("file_path")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the contents of every file in `listing`, range-partitioned by path."""
        listing = self.listing(spark)
        total_bytes = listing.agg(F.sum("byte_length")).first()[0] or 0
        num_partitions = max(
            math.ceil(total_bytes / BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        paths = listing.select("file_path").repartitionByRange(
            num_partitions, "file_path"
        )
        return _map_partitions_batched(paths, self._open, _FILE_CONTENT_SCHEMA)

    def land(self, files: DataFrame, *, again: bool = True) -> DataFrame:
        """Write each file atomically. An existing file with different contents is moved under `_replaced`.

        Paths that are invalid or outside the directory are skipped, as are existing files if `again` is false.
        """
        write = functools.partial(self._write, again)
        return materialize(
            _map_partitions_batched(
                files.select("file_path", "file_bytes"), write, _WRITTEN_FILES_SCHEMA
            )
        )

    def _list(self, rows: Iterator[dict]) -> Iterator[dict]:
        file_system = fs.FileSystem.from_uri(self.uri)[0]
        for row in rows:
            folder = self._root + row["file_path"].removeprefix(self.landed_root)
            for entry in file_system.get_file_info(
                fs.FileSelector(self._for_arrow(folder))
            ):
                if (
                    not entry.base_name.startswith(("_", "."))
                    and entry.type != fs.FileType.NotFound
                ):
                    yield {
                        "file_path": f"{row['file_path'].rstrip('/')}/{entry.base_name}",
                        "modified_at": entry.mtime,
                        "byte_length": entry.size,
                        "is_folder": entry.type == fs.FileType.Directory,
                    }

    def _open(self, rows: Iterator[dict]) -> Iterator[dict]:
        file_system = fs.FileSystem.from_uri(self.uri)[0]
        uri_parts = urlsplit(self.uri)
        for row in rows:
            path = self._locate(row["file_path"])
            if (
                path
                and (
                    file_info := file_system.get_file_info(self._for_arrow(path))
                ).is_file
            ):
                uri = (
                    None
                    if _UNREADABLE_BY_SPARK.search(path)
                    else f"{uri_parts.scheme}://{uri_parts.netloc}{path}"
                )
                metadata = {
                    "modified_at": file_info.mtime,
                    "byte_length": file_info.size,
                    "file_uri": uri,
                }
                yield row | metadata | {
                    "file_bytes": _read_file_bytes(file_system, file_info.path)
                }

    def _write(self, again: bool, rows: Iterator[dict]) -> Iterator[dict]:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        for row in rows:
            if not (path := self._locate(row["file_path"])):
                continue
            path = self._for_arrow(path)
            data = row["file_bytes"]
            exists = file_system.get_file_info(path).is_file
            if exists and not again:
                continue
            if not exists or _read_file_bytes(file_system, path) != data:
                folder, _, name = path.rpartition("/")
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(temp_path) as file:
                    file.write(data)
                if exists:
                    file_system.create_dir(
                        backup_dir := f"{root}/_replaced/{uuid.uuid4().hex}"
                    )
                    file_system.move(path, f"{backup_dir}/{name}")
                file_system.move(temp_path, path)
            yield {"file_path": row["file_path"], "byte_length": len(data)}

    def _locate(self, message_path: str) -> str | None:
        """Resolve an untrusted path from a message. Return None if it is invalid or outside the root directory."""
        parts = message_path.removeprefix(self.landed_root).split("/")
        path = self._root + "/".join(parts)
        has_valid_parts = all(
            part not in ("", ".", "..") and len(part.encode()) < 256 for part in parts
        )
        is_valid = has_valid_parts and "\0" not in path and len(path.encode()) < 4096
        return path if is_valid and message_path.startswith(self.landed_root) else None

    def _for_arrow(self, path: str) -> str:
        """Convert to an Arrow path, which includes the bucket name on object stores."""
        return self._arrow_root + path.removeprefix(self._root)

    @functools.cached_property
    def _arrow_root(self) -> str:
        return fs.FileSystem.from_uri(self.uri)[1].rstrip("/") + "/"


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
    """Read a file, or return None if permission is denied. Other errors are file system faults and fail the task."""
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except PermissionError:
        return None


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition by path hash. The rows are tiny, so AQE would otherwise coalesce all file I/O into one task."""
    return paths.repartition(
        paths.sparkSession.sparkContext.defaultParallelism, xxhash64("file_path")
    )


def _map_partitions_batched(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows and emit the results in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, batch_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            results.append(result)
            batch_bytes += len(result.get("file_bytes") or b"")
            if len(results) >= _MAX_BATCH_ROWS or batch_bytes >= _MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)
