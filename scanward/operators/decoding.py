"""Decode stored image files in place. Only measurements are shuffled, never the decoded pixels.

Plain PNG is decoded in the task that reads it. JPEG and less common PNG variants are deferred to Spark's image source,
which uses the JVM's readers but accepts only standalone files. An image with a `file_uri` is already such a file and is
read from that location. An image stored as a table row is temporarily spooled to the shared folder.
"""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scanward.imaging import pixels
from scanward.operators.narrowing import KeyFilter
from scanward.operators.ordering import with_row_numbers
from scanward.session import default_settings
from scanward.sources.filesystem import Folder, escape_glob
from scanward.workspace import materialize, materialize_counting, scratch_folder

# The image source lists its files on the driver, so it is given at most this many paths at a time.
MAX_IMAGES_PER_CHUNK = 250_000

# A batch of preprocessed pixels takes 1.6 MB, small enough for Python and the JVM to reuse buffers without reallocating.
_IMAGES_PER_BATCH = 32
_DEFERRED_FILE_SCHEMA = "handed_path string, lies_at string"

MeasureFn = Callable[[pixels.DecodedImage], dict[str, object]]


def measure_images(
    files: DataFrame, measure: MeasureFn, schema: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Replace `file_bytes` with the columns in `schema`, computed by applying `measure` to each image.

    If decoding or `measure` fails on a file, its row is kept with null measurements and the cause in `decode_error`.
    If `wanted`, a DataFrame of `file_path`, is given, other files are skipped where filtering is worth the cost.
    """
    files, schema = _repartition_if_small(files), f"{schema}, decode_error string"
    if wanted is not None:
        path_filter = KeyFilter(wanted, "file_path")
        files = path_filter.narrow(files)
        if path_filter.count <= MAX_IMAGES_PER_CHUNK:
            return _measure_chunk(files, measure, schema)

    def defer_file(file: dict) -> dict[str, object]:
        return _reference_source_file(file) or {"is_left": True}

    first_pass, counts = materialize_counting(
        _measure_in_tasks(
            files,
            measure,
            f"{schema}, {_DEFERRED_FILE_SCHEMA}, is_left boolean",
            defer_file,
        ),
        left=col("is_left"),
        in_place=isnotnull("lies_at"),
    )
    measured = first_pass.where("lies_at IS NULL").drop(
        "handed_path", "lies_at", "is_left"
    )
    in_place_files = first_pass.where("lies_at IS NOT NULL").drop("is_left")
    paths_to_spool = first_pass.where("is_left").select("file_path")

    def measure_in_place(chunk: DataFrame) -> DataFrame:
        return _measure_deferred_files(
            in_place_files, _collect_locations(chunk), measure, schema
        )

    def spool_and_measure(chunk: DataFrame) -> DataFrame:
        results = _measure_chunk(
            KeyFilter(chunk, "file_path").narrow(files), measure, schema
        )
        return results.join(chunk, "file_path", "left_semi")

    if counts["in_place"]:
        measured = measured.unionByName(
            _process_in_chunks(
                in_place_files.select("lies_at"), counts["in_place"], measure_in_place
            )
        )
    if counts["left"]:
        spooled_results = _process_in_chunks(
            paths_to_spool, counts["left"], spool_and_measure
        )
        measured = measured.join(paths_to_spool, "file_path", "left_anti").unionByName(
            spooled_results
        )
    return measured


def _process_in_chunks(
    paths: DataFrame, path_count: int, process_chunk: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `process_chunk` to materialized `paths`, at most `MAX_IMAGES_PER_CHUNK` at a time, and combine the results."""
    if path_count <= MAX_IMAGES_PER_CHUNK:
        return process_chunk(paths)
    numbered = with_row_numbers(paths.distinct(), paths.columns)
    with scratch_folder(paths.sparkSession) as folder:
        for start in range(1, numbered.count() + 1, MAX_IMAGES_PER_CHUNK):
            chunk = materialize(
                numbered.where(
                    col("row_no").between(start, start + MAX_IMAGES_PER_CHUNK - 1)
                )
            )
            process_chunk(chunk).write.mode("append").parquet(folder)
        return materialize(paths.sparkSession.read.parquet(escape_glob(folder)))


def _measure_chunk(files: DataFrame, measure: MeasureFn, schema: str) -> DataFrame:
    """Measure a chunk of files small enough for a single image source read."""
    spark = files.sparkSession
    with scratch_folder(spark) as spool_dir:
        spool_uri = Folder(spark, spool_dir).uri()

        def stage_file(file: dict) -> dict[str, object]:
            return _reference_source_file(file) or {
                "handed_path": _write_spool_file(file["data"], spool_uri)
            }

        measured, counts = materialize_counting(
            _measure_in_tasks(
                files, measure, f"{schema}, {_DEFERRED_FILE_SCHEMA}", stage_file
            ),
            handed=isnotnull("handed_path"),
            in_place=isnotnull("lies_at"),
        )
        direct_results = measured.where("handed_path IS NULL").drop(
            "handed_path", "lies_at"
        )
        if not counts["handed"]:
            return direct_results
        locations = [spool_dir] if counts["handed"] > counts["in_place"] else []
        if counts["in_place"]:
            locations += _collect_locations(measured)
        return direct_results.unionByName(
            _measure_deferred_files(measured, locations, measure, schema)
        )


def _measure_deferred_files(
    handed: DataFrame, locations: list[str], measure: MeasureFn, schema: str
) -> DataFrame:
    """Measure the deferred files in `handed` that the image source finds at `locations`."""
    spark = handed.sparkSession

    def measure_image(image: dict) -> dict[str, object]:
        return {"handed_path": unquote(urlsplit(image["origin"]).path)} | _try_measure(
            _from_spark_image, measure, image
        )

    with default_settings(spark, _small_file_settings(spark)):
        images = spark.read.load(
            list(map(escape_glob, locations)), "image", recursiveFileLookup=True
        )
        measurements = _replace_column(
            images, "image", measure_image, f"{schema}, handed_path string"
        )
        pending_files = handed.drop(
            "lies_at", *measurements.drop("handed_path").columns
        )
        # Force a sort-merge join: file size does not predict the size of the measurements, so broadcasting is unsafe.
        return materialize(
            pending_files.join(measurements.hint("merge"), "handed_path").drop(
                "handed_path"
            )
        )


def _small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce task overhead for small files.

    By default Spark runs one listing task per path and reads 32 files per task, which costs more than the decoding.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }


def _reference_source_file(file: dict) -> dict[str, object] | None:
    return file["uri"] and {
        "lies_at": file["uri"],
        "handed_path": "/" + file["uri"].split("/", 3)[3],
    }


def _collect_locations(handed: DataFrame) -> list[str]:
    return handed.select("lies_at").dropna().toArrow()["lies_at"].unique().to_pylist()


def _measure_in_tasks(
    files: DataFrame, measure: MeasureFn, schema: str, fallback: Callable[[dict], dict]
) -> DataFrame:
    """Measure files that can be decoded in the reading task. For the rest, pass `data` and `uri` to `fallback`."""
    uri = col("file_uri") if "file_uri" in files.columns else lit(None).cast("string")
    packed = files.withColumn(
        "file", struct(col("file_bytes").alias("data"), uri.alias("uri"))
    )

    def measure_file(file: dict) -> dict[str, object]:
        return _try_measure(pixels.decode, measure, file["data"]) or fallback(file)

    return _replace_column(
        packed.drop("file_bytes", "file_uri"), "file", measure_file, schema
    )


def _try_measure(
    decode: Callable[..., pixels.DecodedImage | None],
    measure: MeasureFn,
    content: object,
) -> dict | None:
    """Decode and measure an image, reporting failures as `decode_error` so that one bad image cannot fail the job.

    ImportError is re-raised because it indicates a missing dependency rather than bad data.
    """
    try:
        image = decode(content)
        return image and measure(image)
    except pixels.UndecodableImage as error:
        return {"decode_error": str(error)}
    except ImportError:
        raise
    except Exception as error:
        return {"decode_error": f"{type(error).__name__}: {error}"}


def _from_spark_image(image: dict) -> pixels.DecodedImage:
    if image["height"] < 0:
        raise pixels.UndecodableImage("the pixel data is damaged")
    samples = np.frombuffer(image["data"], np.uint8).reshape(
        image["height"], image["width"], -1
    )
    # The image source returns BGR or BGRA, so convert to RGB.
    return pixels.from_bands([samples[:, :, 2::-1]], image["height"])


def _repartition_if_small(files: DataFrame) -> DataFrame:
    """Repartition the input if it has fewer partitions than cores. Larger inputs are not shuffled."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "file_path")
        if files.rdd.getNumPartitions() < cores
        else files
    )


def _replace_column(
    df: DataFrame, name: str, compute: Callable[[object], dict], schema: str
) -> DataFrame:
    """Replace column `name` with the columns in `schema` by applying `compute` to each of its values."""
    passthrough_schema = df.drop(name).schema
    added_schema = StructType.fromDDL(schema)
    added_type = to_arrow_type(added_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Small files can decompress into large results, so keep the output batches small.
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                batch_slice = batch.slice(start, _IMAGES_PER_BATCH)
                results = pa.array(
                    [compute(value.as_py()) for value in batch_slice[name]], added_type
                )
                columns = [
                    *batch_slice.select(passthrough_schema.names).columns,
                    *results.flatten(),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, [*passthrough_schema.names, *added_schema.names]
                )

    return df.mapInArrow(
        transform_batches, StructType([*passthrough_schema, *added_schema])
    )


def _write_spool_file(data: bytes, spool_uri: str) -> str:
    """Write a new file to the partition's subfolder and return its path. Files from failed tasks match no row."""
    file_system, spool_dir = fs.FileSystem.from_uri(spool_uri)
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id}/{uuid.uuid4().hex}"
    file_system.create_dir(f"{spool_dir}/{partition_id}")
    with file_system.open_output_stream(f"{spool_dir}/{name}") as file:
        file.write(data)
    return f"{unquote(urlsplit(spool_uri).path)}/{name}"
