"""Dashboard statistics computed incrementally from the prediction stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from scanward.functions import clock
from scanward.operators import statistics
from scanward.operators.cases import as_cases, is_open
from scanward.operators.changes import with_default_weight
from scanward.sources.tables import get_table
from scanward.streaming.runner import start_stream

PUBLISH_INTERVAL = "5 seconds"
OPEN_METRIC = "open"


class DashboardStatistics:
    """Replaces the `dashboard_statistics` table after every micro-batch.

    The table contains the overall statistics and an 'open' metric counting cases awaiting review per severity level.
    When the input is a store's signed versions, an updated case is retracted from its previous items' counts. State
    is always a single count per item.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "metric string, item string, case_count bigint"
        self.table = get_table(spark, output_dir, "dashboard_statistics", schema)

    def start(
        self,
        predictions: DataFrame,
        checkpoint_dir: str,
        interval: str | None = PUBLISH_INTERVAL,
        as_of: datetime | None = None,
    ) -> StreamingQuery:
        """Start the query. The 24-hour window uses one-minute buckets and ends at `as_of` (default: batch time)."""

        def get_cutoff_minute() -> int:
            return (
                clock.to_epoch_seconds(as_of) - statistics.RECENT_SECONDS
            ) // clock.MINUTE

        def write_batch(batch_df: DataFrame, tag: str) -> None:
            is_minute_bucket = col("metric") == "recent"
            current = batch_df.filter(
                ~is_minute_bucket
                | (col("item").try_cast("bigint") >= get_cutoff_minute())
            )
            current = current.withColumn(
                "item", when(is_minute_bucket, statistics.ALL).otherwise(col("item"))
            )
            positive_counts = current.filter("case_count > 0")
            self.table.replace(
                statistics.sum_dashboard_counts(
                    positive_counts, ("severity", OPEN_METRIC)
                )
            )

        # The cutoff only moves forward, so buckets that have already expired need no state.
        minute = clock.period_index(col("created_at"), clock.MINUTE)
        items = statistics.dashboard_items(
            when(minute >= get_cutoff_minute(), minute.cast("string"))
        )
        items[OPEN_METRIC] = when(is_open(), items["severity"])
        counts = (
            statistics.explode_metric_items(
                as_cases(with_default_weight(predictions)), items, col("weight")
            )
            .groupBy("metric", "item")
            .agg(F.sum("weight").alias("case_count"))
        )
        return start_stream(
            counts, write_batch, checkpoint_dir, mode="complete", interval=interval
        )

    def read(self) -> DataFrame:
        return self.table.read()
