"""Parse and serialize the JSON messages that notify the scoring stream of each landed image."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

from scanward.functions.json_text import (
    quote_json_numbers,
    to_json_with_nulls,
    with_column_once,
    with_parsed_json,
)

# The seven fields of the wire format: column name, JSON key and type.
MESSAGE_FIELDS = (
    ("image_index", "Image Index", "string"),
    ("follow_up", "Follow-up #", "string"),
    ("patient_id", "Patient ID", "string"),
    ("patient_name", "Patient Name", "string"),
    ("patient_age", "Patient Age", "int"),
    ("patient_sex", "Patient Sex", "string"),
    ("hdfs_path", "hdfs_path", "string"),
)
MESSAGE_COLUMNS = tuple(column for column, _, _ in MESSAGE_FIELDS)
MESSAGE_SCHEMA = (
    f"struct<{','.join(f'`{key}`:{dtype}' for _, key, dtype in MESSAGE_FIELDS)}>"
)


def with_message_fields(df: DataFrame) -> DataFrame:
    """Parse `payload` into the seven message columns and a `malformed` flag, for batch or streaming input.

    Rows whose payload is not a single JSON object are kept with null fields. An age that is not a JSON integer
    becomes null without affecting other fields. Numbers in string fields are preserved verbatim.
    """
    quoted = quote_json_numbers(
        col("payload"), [key for _, key, dtype in MESSAGE_FIELDS if dtype == "string"]
    )
    fields = {column: col("_body")[key] for column, key, _ in MESSAGE_FIELDS}
    parsed = with_parsed_json(
        with_column_once(df, "_quoted", quoted), "_body", col("_quoted"), MESSAGE_SCHEMA
    )
    return parsed.withColumns({"malformed": isnull("_body"), **fields}).drop(
        "_quoted", "_body"
    )


def encode_message(extra_fields: Mapping[str, Column] | None = None) -> Column:
    """Serialize the seven message columns, followed by any `extra_fields`, to a JSON payload."""
    values = {key: col(column) for column, key, _ in MESSAGE_FIELDS} | dict(
        extra_fields or {}
    )
    return to_json_with_nulls(
        struct(*[value.alias(key) for key, value in values.items()])
    )
