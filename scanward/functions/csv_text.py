"""Column expressions for parsing CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, regexp_extract, trim, when

_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+'


def parse_csv_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings. Doubled quotes are unescaped; empty and missing fields are null.

    Extra fields are removed first, because Spark's parser fails the job on a line with too many columns.
    """
    truncated_line = regexp_extract(
        line, rf"\A(?:{_FIELD_PATTERN},){{0,{len(field_names) - 1}}}{_FIELD_PATTERN}", 0
    )
    return from_csv(
        truncated_line,
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"'},
    )


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def parse_non_negative_int(field: Column) -> Column:
    """Parse a field of one to nine digits as an integer. Return null for anything else, such as '058Y' or '-1'."""
    return when(field.rlike(r"\A[0-9]{1,9}\z"), field.try_cast("int"))
