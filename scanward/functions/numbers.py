"""Exact percentages and handling of non-finite values, which JSON consumers cannot parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    exp,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)


def percent(count: Column, total: Column, decimals: int = 1) -> Column:
    """Return 100 * count / total, rounded half up using integer arithmetic, or 0 if `total` is 0."""
    scale = 10**decimals
    scaled_pct = call_function("div", count * (200 * scale) + total, total * 2)
    return when(total > 0, scaled_pct / float(scale)).otherwise(0.0)


def sigmoid(logit: Column) -> Column:
    return 1.0 / (1.0 + exp(-logit.cast("double")))


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN also returns false because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column, at any nesting depth."""
    return df.withColumns(
        {
            field.name: _nullify_non_finite_value(df[f"`{field.name}`"], field.dataType)
            for field in df.schema
            if isinstance(
                field.dataType, (DoubleType, FloatType, ArrayType, MapType, StructType)
            )
        }
    )


def _nullify_non_finite_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _nullify_non_finite_value(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value,
            lambda _, entry: _nullify_non_finite_value(entry, data_type.valueType),
        )
    if isinstance(data_type, StructType):
        fields = [
            _nullify_non_finite_value(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
