"""Collect and broadcast helpers guarded by size checks."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from scanward.workspace import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
_FIELD_OVERHEAD_BYTES = 24


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise instead of truncating if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with a conservative estimate of its size in bytes as a join table."""
    df = materialize(df)
    row_bytes = octet_length(struct("*").cast("string")) + _FIELD_OVERHEAD_BYTES * len(
        df.columns
    )
    return df, df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows of `df` with no match in `keys`. Intended for wide, uniquely keyed rows that are costly to shuffle.

    The size of `keys` is estimated first: it is broadcast if small enough, otherwise both sides are shuffled.
    """
    keys, size = materialize_with_size(keys)
    if size == 0:
        return df
    unmatched_df = df.join(
        broadcast(keys) if fits_broadcast(size) else keys, keys.columns, "left_anti"
    )
    return unmatched_df.select(*df.columns)
