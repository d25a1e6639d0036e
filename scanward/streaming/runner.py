"""Helpers for running streaming queries with exactly-once table writes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scanward.session import SHUFFLE_PARTITIONS, default_partitions, default_settings
from scanward.sources.filesystem import Folder

BatchWriter = Callable[[DataFrame, str], object]

# Use RocksDB because state outgrows the heap. Changelog checkpointing keeps the cost of a checkpoint
# proportional to the changes in the micro-batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    write: BatchWriter,
    checkpoint_dir: str,
    *,
    mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `write(batch_df, tag)` for each micro-batch.

    The query triggers every `interval`. If `interval` is None, it processes all available input and stops.

    The tag combines the query ID and batch ID into an idempotency key. A batch replayed after a crash has the
    same tag, so tables skip it, while a query with a new checkpoint never reuses old tags. An error in `write`
    stops the query before the batch is committed to the checkpoint.
    """
    spark = stream_df.sparkSession
    may_be_replay = Folder(spark, checkpoint_dir).has("offsets")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        if may_be_replay and mode != "append":
            # Force evaluation: state is committed only if the batch is computed, and tables may skip a replayed batch.
            batch_df.write.format("noop").mode("append").save()
        may_be_replay = False
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "streams need PySpark's default pinned-thread mode to identify their batches"
            )
        write(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # The number of state partitions is set on the first run and stays fixed for the lifetime of the checkpoint.
    with default_settings(
        spark, {**_STATE_SETTINGS, SHUFFLE_PARTITIONS: str(default_partitions(spark))}
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def with_batch_cached(write: BatchWriter) -> BatchWriter:
    """Cache each micro-batch while `write` runs, for writers that read the batch more than once."""

    def write_cached(batch_df: DataFrame, tag: str) -> None:
        try:
            write(batch_df.persist(), tag)
        finally:
            batch_df.unpersist()

    return write_cached


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first arrives.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the shuffle
    toward one task. Deduplicating each Arrow record batch first prevents that.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
