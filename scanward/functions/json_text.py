"""Strict JSON parsing on top of `from_json`."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    inline,
    json_array_length,
    lit,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: str, *, allow_nan: bool = True
) -> DataFrame:
    """Add a column with `text` parsed as exactly one JSON value of type `schema`, or null for anything else.

    `from_json` stops after the first value and would accept `{"a": 1} junk`. To reject trailing content, the
    text is parsed as the first element of a two-element array. In the rare case that the text could close this
    array itself, it must also parse as the only element of a separate array.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    without_nan = regexp_replace(text, "NaN|Infinity", "0")
    is_single_value = json_array_length(concat(lit("["), without_nan, lit("]"))) == 1
    is_safe_to_wrap = when(
        text.contains("null") & text.rlike(r",\s*null\s*\]"), is_single_value
    ).otherwise(True)
    wrapped = when(is_safe_to_wrap, concat(lit("["), text, lit(",null]")))
    parsed = with_column_once(df, name, from_json(wrapped, f"array<{schema}>", options))
    return parsed.withColumn(
        name,
        F.expr(
            f"IF(size({name}) = 2 AND get({name}, 1) IS NULL, get({name}, 0), NULL)"
        ),
    )


def quote_json_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of `keys`. Spark converts an unquoted number via double when reading it as a string."""
    key_pattern = "|".join(rf"\Q{key}\E" for key in keys)
    return regexp_replace(
        text, rf'("(?:{key_pattern})"\s*:\s*)({_NUMBER_PATTERN})(?=\s*[,}}])', '$1"$2"'
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return to_json(value, {"ignoreNullFields": "false", "timeZone": "UTC"})


def nested_literal(value: Any, schema: str | ArrayType) -> Column:
    """Embed a small nested Python value in the query plan as a single literal."""
    return from_json(lit(json.dumps(value)), schema)


def create_literal_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows without using a Python worker."""
    rows_array = nested_literal(rows, ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. It
    cannot inline a generator's output, and filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))
