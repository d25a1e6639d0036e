"""Column expressions for patient names and other free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, when


def has_text(text: Column) -> Column:
    """Check that `text` is neither null nor empty. Never returns null and supports Parquet predicate pushdown."""
    return text.isNotNull() & (text != "")


def text_or_null(text: Column) -> Column:
    return when(text != "", text)


def name_matches(name: Column, pattern: str) -> Column:
    """Check whether the regex matches anywhere in a name, using Unicode-aware case-insensitive matching."""
    return name.isNotNull() & name.rlike(f"(?iu){pattern}")


def name_key(name: Column) -> Column:
    """Normalize a name to a lowercase matching key, preserving accents and whitespace."""
    return lower(text_or_null(name))


def display_name(name: Column, patient_id: Column) -> Column:
    return coalesce(text_or_null(name), patient_id)
