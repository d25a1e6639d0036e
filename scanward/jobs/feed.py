"""Batch feed: copy the inbox images listed in a manifest to the landing zone and publish their messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    current_timestamp,
    format_string,
    lit,
)

from scanward.functions.messages import encode_message
from scanward.functions.paths import INBOX_ROOT
from scanward.operators.manifest import BATCH_SIZE, assign_batches
from scanward.operators.skew import find_hot_keys, salted_join
from scanward.sources.image_store import ImageStore, ImageSink
from scanward.sources.tables import write_table
from scanward.sources.topics import FolderTopic, Topic
from scanward.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class FeedResult:
    sent_lines: DataFrame
    missing_images: DataFrame
    messages_sent: int


def feed_manifest(
    lines: DataFrame,
    files: DataFrame,
    output_dir: str,
    *,
    topic: Topic | None = None,
    feed_name: str = "manifest",
    batch_size: int = BATCH_SIZE,
    inbox_root: str = INBOX_ROOT,
    landing: ImageSink | None = None,
) -> FeedResult:
    """Copy each listed image to its numbered batch directory, then publish one message per manifest line.

    Lines without an image are written to `missing_images` but still count toward batch assignment. A rerun rewrites
    the images without publishing duplicate messages for the same `feed_name`.
    """
    spark = lines.sparkSession
    landing = landing or ImageStore(spark, output_dir)
    batched_lines = assign_batches(lines, batch_size).withColumns(
        {
            "inbox_path": concat(lit(inbox_root), "image_index"),
            "hdfs_path": concat(lit(landing.landed_root), "landed_path"),
        }
    )
    inbox = files.filter(col("file_path").startswith(inbox_root))
    inbox = inbox.select(col("file_path").alias("inbox_path"), "file_bytes")
    copy_paths = batched_lines.select(
        "inbox_path", col("hdfs_path").alias("file_path")
    ).distinct()
    hot_keys = find_hot_keys(batched_lines, "inbox_path")
    matching_files = salted_join(
        copy_paths,
        inbox,
        "inbox_path",
        spread_by="file_path",
        how="inner",
        hot=hot_keys,
        heavy=True,
    )
    landed_files = landing.land(matching_files)

    file_sizes = landed_files.select(col("file_path").alias("hdfs_path"), "byte_length")
    valid_lines = batched_lines.filter(col("image_index").isNotNull())
    matched_lines = materialize(valid_lines.join(file_sizes, "hdfs_path"))
    unmatched_lines = batched_lines.join(matched_lines, "line_no", "left_anti").select(
        "line_no", "batch_no", "image_index"
    )
    messages = matched_lines.select(
        format_string("%s:%019d:%s", lit(feed_name), "line_no", "landed_path").alias(
            "message_key"
        ),
        col("line_no").alias("source_id"),
        current_timestamp().alias("published_at"),
        encode_message({"Finding Labels": array_join("finding_labels", "|")}).alias(
            "payload"
        ),
    )
    topic = topic or FolderTopic(spark, output_dir)
    missing_images, sent_count = run_concurrently(
        spark,
        lambda: write_table(unmatched_lines, output_dir, "missing_images"),
        lambda: topic.publish(messages),
    )
    return FeedResult(matched_lines, missing_images, sent_count)
