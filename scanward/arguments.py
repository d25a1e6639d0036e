"""Argument validation that fails fast, before any Spark job starts."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession


def require_between(
    name: str, value: int, min_value: int, max_value: int | None = None
) -> None:
    """Require an integer between `min_value` and `max_value`, inclusive. The upper bound is optional."""
    is_integer = isinstance(value, int) and not isinstance(value, bool)
    if (
        not is_integer
        or value < min_value
        or (max_value is not None and value > max_value)
    ):
        allowed = (
            f"at least {min_value}"
            if max_value is None
            else f"between {min_value} and {max_value}"
        )
        raise ValueError(f"{name} must be a whole number {allowed}, got {value!r}")


def require_one_of(name: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


def require_probability(name: str, value: float) -> None:
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must be between 0 and 1, got {value!r}")


def require_valid_regex(spark: SparkSession, pattern: str) -> None:
    """Validate the pattern on the JVM, because Spark uses Java's regex syntax."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        raise ValueError(
            f"pattern must be a regular expression, got {pattern!r}"
        ) from None
