"""Skew-safe row numbering, running sums, lag values and pagination.

A plain window sorts each group in a single task. Here a large group is range-partitioned into
consecutive slices, each slice is processed independently, and one summary row per slice propagates
the results across slice boundaries. The slices are checkpointed because range boundaries are sampled:
the summaries and the rows must use the same boundaries, even after an executor is lost.

All functions require `order` to be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from scanward.operators.skew import HotKeys
from scanward.workspace import materialize

SortOrder = Sequence[str | Column]

# Spark keeps a top-k per map task for ranks up to this depth; deeper pages need a distributed sort.
TOP_K_DEPTH = 1000

_SLICE_COLUMN = "_slice"


def first_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(frame, key, order, min_by)


def last_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by `order` for each key, using partial aggregation before the shuffle."""
    return _pick_per_key(frame, key, order, max_by)


def with_row_numbers(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global 1-based `row_no` and the row count as `total`, using a single shuffle."""
    sliced_df = _sort_into_slices(frame, order)
    summary_window = Window.orderBy(_SLICE_COLUMN)
    # One row per shuffle partition, regardless of the input size.
    offsets_df = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(F.count("*").alias("rows"), F.max("_position").alias("last"))
        .select(
            _SLICE_COLUMN,
            (F.sum("rows").over(summary_window) - col("last")).alias("_shift"),
            F.sum("rows").over(_unbounded_window(summary_window)).alias("total"),
        )
    )
    return (
        sliced_df.join(broadcast(offsets_df), _SLICE_COLUMN)
        .withColumn("row_no", col("_position") + col("_shift"))
        .drop(_SLICE_COLUMN, "_position", "_shift")
    )


def scan_in_order(
    frame: DataFrame,
    *,
    group: Sequence[str] = (),
    order: SortOrder,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
    cut_by: SortOrder | None = None,
) -> DataFrame:
    """Add running sums, totals and lag values over each group sorted by `order`.

    Each mapping entry adds one column: `running` sums a count up to and including the current row, `totals`
    sums it over the group, and `previous` takes a value from the preceding row. If `hot` is given, only the
    hot keys are sliced and all other groups use a regular window. Otherwise every group is treated as large.

    Range partitioning collects a sample of the sort keys. If they are long, pass shorter keys with a
    consistent ordering as `cut_by`.
    """
    running, totals, previous = running or {}, totals or {}, previous or {}
    sliced_df = None
    range_keys = [*group, *(cut_by or order)]
    input_df = frame.withColumn(_SLICE_COLUMN, lit(0))
    if hot is None:
        input_df = sliced_df = _sort_into_slices(frame, [*group, *order], range_keys)
    elif hot:
        sliced_df = _sort_into_slices(
            frame.filter(hot.is_hot()), [*group, *order], range_keys
        )
        input_df = input_df.filter(~hot.is_hot()).unionByName(
            sliced_df, allowMissingColumns=True
        )

    slice_window = Window.partitionBy(*group, _SLICE_COLUMN).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        name: F.sum(count).over(running_window) for name, count in running.items()
    }
    window_columns |= {
        name: F.sum(count).over(_unbounded_window(slice_window))
        for name, count in totals.items()
    }
    # Wrap in a struct so that a null value in the previous row is not mistaken for the start of a slice.
    window_columns |= {
        name: lag(_wrap_in_struct(value)).over(slice_window)
        for name, value in previous.items()
    }
    result_df = input_df.withColumns(window_columns)

    if sliced_df is not None:
        result_df = _carry_across_slices(
            result_df, sliced_df, group, running, totals, previous
        )
    return result_df.withColumns({name: col(name)["value"] for name in previous}).drop(
        _SLICE_COLUMN, "_position"
    )


def paginate(
    frame: DataFrame,
    order: SortOrder,
    limit: int,
    skip: int = 0,
    group: Sequence[str] = (),
) -> DataFrame:
    """Return rows `skip + 1` to `skip + limit` of each group, with their row number as `row_no`."""
    max_row_no = skip + limit
    if max_row_no <= TOP_K_DEPTH:
        candidates_df = frame if group else frame.orderBy(*order).limit(max_row_no)
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        numbered_df = candidates_df.withColumn("row_no", row_number)
    elif group:
        numbered_df = scan_in_order(
            frame, group=group, order=order, running={"row_no": lit(1)}
        )
    else:
        numbered_df = with_row_numbers(frame, order).drop("total")
    return numbered_df.filter((col("row_no") > skip) & (col("row_no") <= max_row_no))


def row_count(frame: DataFrame) -> Column:
    """Return the row count of `frame` as a scalar subquery for use in another DataFrame."""
    return frame.agg(F.count("*")).scalar()


def _pick_per_key(
    frame: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_struct = struct(*[name for name in frame.columns if name not in key])
    deduplicated_df = frame.groupBy(*key).agg(
        agg_func(value_struct, struct(*order)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(*frame.columns)


def _sort_into_slices(
    frame: DataFrame, order: SortOrder, cut_by: SortOrder | None = None
) -> DataFrame:
    """Range-partition into sorted slices, with consecutive `_position` values within each slice."""
    return materialize(
        frame.repartitionByRange(*(cut_by or order))
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )


def _carry_across_slices(
    windowed_df: DataFrame,
    sliced_df: DataFrame,
    group: Sequence[str],
    running: Mapping[str, Column],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Adjust per-slice window results using summaries of the group's other slices."""
    summaries_df = sliced_df.groupBy(*group, _SLICE_COLUMN).agg(
        *[F.sum(count).alias(name) for name, count in {**running, **totals}.items()],
        *[
            max_by(_wrap_in_struct(value), "_position").alias(name)
            for name, value in previous.items()
        ],
    )
    window = Window.partitionBy(*group).orderBy(_SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_expr = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in running],
        *[F.sum(name).over(_unbounded_window(window)).alias(name) for name in totals],
        *[lag(name).over(window).alias(name) for name in previous],
    )
    key = struct(*group, _SLICE_COLUMN)
    # Each boundary splits at most one group, so at most two rows per shuffle partition are broadcast.
    carry_df = summaries_df.select(
        key.alias("_piece"),
        carry_expr.alias("_carry"),
        F.count("*").over(_unbounded_window(window)).alias("_pieces"),
    ).filter(col("_pieces") > 1)

    carry = col("_carry")
    adjusted_columns = {
        name: col(name) + coalesce(carry[name], lit(0)) for name in running
    }
    adjusted_columns |= {name: coalesce(carry[name], col(name)) for name in totals}
    adjusted_columns |= {name: coalesce(col(name), carry[name]) for name in previous}
    return (
        windowed_df.withColumn("_piece", key)
        .join(broadcast(carry_df), "_piece", "left")
        .withColumns(adjusted_columns)
        .drop("_piece", "_pieces", "_carry")
    )


def _wrap_in_struct(value: Column) -> Column:
    return struct(value.alias("value"))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
