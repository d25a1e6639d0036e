"""Range predicates that enable Parquet data skipping."""

import itertools
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit

MAX_RANGES = 32

Range = tuple[Any, Any]


def merge_ranges(
    ranges: list[Range], gap_size: Callable[[Any, Any], int]
) -> list[Range]:
    """Merge inclusive ranges into at most `MAX_RANGES` covering ranges, preserving the largest gaps."""
    ranges = sorted(set(map(tuple, ranges)))
    if len(ranges) <= MAX_RANGES:
        return ranges
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: -gap_size(ranges[i - 1][1], ranges[i][0])
    )
    splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], max(high for _, high in ranges[start:end]))
        for start, end in itertools.pairwise(splits)
    ]


def in_ranges(value: Column, ranges: list[Range]) -> Column:
    if len(ranges) <= 1:
        return value.between(*ranges[0]) if ranges else lit(False)
    return in_ranges(value, ranges[: len(ranges) // 2]) | in_ranges(
        value, ranges[len(ranges) // 2 :]
    )
