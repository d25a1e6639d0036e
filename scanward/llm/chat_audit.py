"""Round-trip validation of formatted conversations against their source turns."""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, length, lit, sha2, size, transform

from scanward.llm.chat import extract_loss_texts, parse_turns


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Return each conversation's turn count, loss and total character counts, and digests of its turns and loss text.

    Partial SHA-256 digests cannot be merged, so multi-part conversations are hashed incrementally in part order.
    """
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parts = formatted.withColumn("turns", parse_turns("formatted", "open_role")).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        array_join(serialized_turns, "").alias("said"),
        array_join(extract_loss_texts("formatted", "loss_spans"), "").alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    single_part_digests = parts.filter("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    sorted_parts = (
        parts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(_streamed_digests, single_part_digests.schema)
    )


def _streamed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in itertools.groupby(rows, lambda row: row["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["learned"])
            formatted_chars += part["formatted_chars"]
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "n_turns": [n_turns],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [loss_chars],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [formatted_chars],
            }
        )
