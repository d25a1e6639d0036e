"""Scoring latency, measured from an image's announcement message to its stored result."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scanward import schemas
from scanward.functions import clock
from scanward.functions.messages import with_message_fields
from scanward.functions.ranges import merge_ranges, in_ranges
from scanward.functions.text import has_text
from scanward.operators.bounded import collect_at_most
from scanward.operators.skew import salted_join, broadcast_or_salted_join
from scanward.sources.tables import get_table
from scanward.streaming.keyed import UpsertTable
from scanward.streaming.runner import start_stream
from scanward.workspace import materialize

RESULT_TIMEOUT_SECONDS = clock.HOUR

# Upper bound on distinct days: IDs encode a 32-bit timestamp in seconds, which spans fewer days than this.
_MAX_DAYS = 50_000
_EVENT_SCHEMA = (
    "image_index string, second bigint, msg_offset bigint, prediction_id string"
)
_IS_MESSAGE = "msg_offset IS NOT NULL"
_IS_RESULT = "prediction_id IS NOT NULL"


class ScoringLatency:
    """Matches each message to its image's first result within an hour and upserts it into `scoring_latency`.

    A stream-stream join would produce a Cartesian product of messages and results for a frequently repeated
    image. Instead, both are logged in `latency_events`, and each micro-batch resolves its own messages and any
    earlier ones that its results may match, without a many-to-many join.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = "msg_offset bigint, image_index string, prediction_id string, latency_seconds bigint"
        self.table = UpsertTable(
            spark, output_dir, "scoring_latency", schema, key=["msg_offset"]
        )
        self.events = get_table(spark, output_dir, "latency_events", _EVENT_SCHEMA)

    def start(
        self,
        messages: DataFrame,
        predictions: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        message_events = with_message_fields(messages).select(
            "image_index", "msg_offset", unix_seconds("published_at").alias("second")
        )
        result_events = predictions.select(
            "image_index",
            "prediction_id",
            unix_seconds(clock.creation_time(col("prediction_id"))).alias("second"),
        )
        events = (
            message_events.unionByName(result_events, allowMissingColumns=True)
            .filter(has_text(col("image_index")) & col("second").isNotNull())
            .select(*schemas.column_names(_EVENT_SCHEMA))
        )
        return start_stream(
            events, self._settle, checkpoint_dir, mode="append", interval=interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _settle(self, batch_df: DataFrame, tag: str) -> None:
        has_history = self.events.exists()
        events = new_events = self.events.append(batch_df, tag)
        messages = new_events.filter(_IS_MESSAGE)
        if has_history:
            event_ts = col("second")
            timeout = RESULT_TIMEOUT_SECONDS
            days = new_events.groupBy(floor(event_ts / clock.DAY).alias("day")).agg(
                F.min(event_ts), F.max(event_ts)
            )
            ranges = merge_ranges(
                collect_at_most(days.drop("day"), _MAX_DAYS, "days"),
                lambda end, start: start - end,
            )
            if not ranges:
                return
            # The time ranges are pushed down to Parquet, which skips the rest of the log.
            # A late row adds only the hours around it to the scan.
            events = self.events.read().filter(
                in_ranges(event_ts, [(lo - timeout, hi + timeout) for lo, hi in ranges])
            )
            candidates = events.filter(_IS_MESSAGE).filter(
                in_ranges(event_ts, [(lo - timeout, hi) for lo, hi in ranges])
            )
            messages = materialize(
                _filter_events_by_image(new_events, candidates, "msg_offset")
            )
        results = _filter_events_by_image(
            messages, events.filter(_IS_RESULT), "prediction_id"
        )
        self.table.append(_match_messages_to_results(messages, results), tag)


def _filter_events_by_image(
    keys_df: DataFrame, events: DataFrame, id_column: str
) -> DataFrame:
    image_keys = keys_df.select("image_index").distinct()
    return broadcast_or_salted_join(
        events, image_keys, "image_index", spread_by=id_column, how="left_semi"
    )


def _match_messages_to_results(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Match each message to the lowest `prediction_id` among its image's results in the following hour.

    That interval covers the rest of the message's hourly bucket plus the next bucket up to the same offset.
    The lowest ID is therefore the lesser of two running minima, each over at most 3,600 rows per image.
    """
    hour_no = floor(col("second") / RESULT_TIMEOUT_SECONDS)
    offset = pmod("second", lit(RESULT_TIMEOUT_SECONDS))
    messages = messages.withColumns({"hour_no": hour_no, "offset": offset})
    results = results.withColumn(
        "hour_no", explode(array(hour_no, hour_no - 1))
    ).withColumn("offset", offset)

    key_columns = ["image_index", "hour_no", "offset"]
    per_second = (
        messages.unionByName(results)
        .groupBy(*key_columns)
        .agg(
            count("msg_offset").alias("messages"),
            F.min(when(col("hour_no") == hour_no, col("prediction_id"))).alias(
                "this_hour"
            ),
            F.min(when(col("hour_no") < hour_no, col("prediction_id"))).alias(
                "next_hour"
            ),
        )
    )
    window = Window.partitionBy("image_index", "hour_no")
    min_prediction_id = least(
        F.min("this_hour").over(window.orderBy(desc("offset"))),
        F.min("next_hour").over(window.orderBy("offset")),
    )
    join_key = struct(*key_columns).alias("moment")
    matches = (
        per_second.withColumn("answer", min_prediction_id)
        .filter("messages > 0")
        .select(join_key, "answer")
    )
    return salted_join(
        messages.select("*", join_key), matches, "moment", spread_by="msg_offset"
    ).select(
        "msg_offset",
        "image_index",
        col("answer").alias("prediction_id"),
        (unix_seconds(clock.creation_time(col("answer"))) - col("second")).alias(
            "latency_seconds"
        ),
    )
