"""Sliding-window sums over the distinct values of a sequence, at a cost independent of window size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lag, lit, struct


def window_sums(
    occurrences: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum each measure over the distinct values in every window, identified by `keys` and a zero-based `start`.

    `occurrences` has one row per sequence element, with its zero-based position `at`, its `value` and the window size
    `span`. The `keys` columns identify the sequence. Windows that extend past the end of a sequence are truncated.

    An occurrence contributes from the first window in which it is the earliest occurrence of its value until the
    window slides past it. It is therefore added once and subtracted once, and a running sum yields every window.
    """
    position = col("at")
    previous_position = lag(position).over(
        Window.partitionBy(*keys, "value").orderBy(position)
    )
    enter_event = struct(col("enters").alias("start"), lit(1).alias("sign"))
    exit_event = struct((position + 1).alias("start"), lit(-1).alias("sign"))
    deltas = (
        occurrences.repartition(*keys)
        .withColumn(
            "enters",
            greatest(previous_position + 1, position - col("span") + 1, lit(0)),
        )
        .select("*", inline(array(enter_event, exit_event)))
        .groupBy(*keys, "start")
        .agg(
            *[
                F.sum(col("sign") * measure).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
