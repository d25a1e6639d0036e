"""Profiling, schema inference and image lookup for a schemaless JSON Lines file of image captions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    inline_outer,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    try_parse_json,
    when,
)

from scanward.functions.json_text import with_column_once, with_parsed_json
from scanward.functions.paths import store_path
from scanward.operators.images import scan_files
from scanward.operators.skew import salted_join
from scanward.workspace import materialize

_JSON_STRING_CAPTURE_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Maps the patterns for strings (excluding keys), integers and decimals to a short placeholder of the same type.
_VALUE_PLACEHOLDERS = {
    rf"{_JSON_STRING_PATTERN}(?!\s*+:)": '""',
    r"-?[0-9]{1,18}+(?![.0-9eE])": "0",
    r"-?[0-9]{1,18}+\.[0-9]{1,20}+(?![0-9eE])": "0.5",
}
# The JSON parser accepts 1,000 levels of nesting. LIMIT ALL disables Spark's row limit for recursive CTEs.
_FIELD_TYPES_SQL = """
WITH RECURSIVE fields(field_path, type, container) MAX RECURSION LEVEL 1002 AS (
    SELECT CAST(array() AS array<string>), 'OBJECT', try_parse_json(shape) FROM {shapes}
    UNION ALL
    SELECT field_path, type, IF(type IN ('OBJECT', 'ARRAY'), value, NULL)
    FROM (
        SELECT array_append(field_path, key) AS field_path, value,
            regexp_extract(schema_of_variant(value), '^[A-Z]+', 0) AS type
        FROM fields, LATERAL variant_explode(container)
    )
)
SELECT field_path, sort_array(collect_set(type)) AS types
FROM (SELECT field_path, type FROM fields LIMIT ALL)
WHERE size(field_path) > 0
GROUP BY field_path
"""


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the occurrence counts and value types of each top-level key in the lines that are JSON objects.

    Keys are treated as data rather than columns, which supports any number of keys, keys containing dots
    and keys that differ only in case.
    """
    text = col("line_text")
    record = col("record")
    field = col("field_name")
    # When values are parsed as text, the string "1" is indistinguishable from the number 1. Prefix every
    # string with a marker to preserve its type.
    marked_text = regexp_replace(
        text, _JSON_STRING_CAPTURE_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    non_blank_lines = with_column_once(
        lines.filter(text.rlike(r"(?U)\S")), "marked", marked_text
    )
    parsed = with_parsed_json(
        non_blank_lines, "record", col("marked"), "map<string,string>", allow_nan=False
    )
    # Also count every line under a null key to compute the line totals in the same pass.
    entries = array_append(
        _last_entry_per_key(record), lit(None).cast("struct<key:string,value:string>")
    )
    field_stats = materialize(
        parsed.select(record.isNotNull().alias("in_record"), inline_outer(entries))
        .select(
            substr("key", lit(2)).alias("field_name"),
            _json_type(col("value")).alias("json_type"),
            "in_record",
        )
        .groupBy(field)
        .agg(
            count_if("in_record").alias("present_count"),
            count("json_type").alias("filled_count"),
            sort_array(collect_set("json_type")).alias("json_types"),
            count_if(~col("in_record")).alias("malformed_count"),
        )
    )
    totals = (
        field_stats.filter(field.isNull())
        .select(struct("present_count", "malformed_count"))
        .scalar()
    )
    return field_stats.filter(field.isNotNull()).select(
        *field_stats.drop("malformed_count").columns,
        totals["present_count"].alias("record_count"),
        totals["malformed_count"].alias("malformed_count"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Return one row per JSON `field_path` with its Spark `types`. A null path segment denotes array elements.

    Values are first replaced with placeholders of the same type and the resulting shapes are deduplicated. A single
    recursive CTE then explodes them, descending only into objects and arrays, so any number of keys is supported.
    """
    text = col("line_text")
    objects = lines.filter(text.rlike(r"\A\s*\{") & try_parse_json(text).isNotNull())
    for value_pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        # Resume at the previous match and skip whole tokens up to the next value, so no match starts inside a string.
        skip_pattern = rf'(?:[^"0-9-]++|(?!{value_pattern})(?:{_JSON_STRING_PATTERN}|[-+.0-9eE]++))*+'
        text = regexp_replace(
            text, rf"(?s)\G({skip_pattern}){value_pattern}", f"$1 {placeholder}"
        )
    return lines.sparkSession.sql(
        _FIELD_TYPES_SQL, shapes=objects.select(text.alias("shape")).distinct()
    )


def join_with_images(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each caption with its image dimensions, or a `status` explaining why they are missing."""
    schema = "struct<image_id:string,caption:string,hdfs_path:string>"
    records = with_parsed_json(
        lines, "record", col("line_text"), schema, allow_nan=False
    )
    captions = materialize(
        records.filter(col("record").isNotNull()).select(
            "line_no",
            "record.image_id",
            "record.caption",
            store_path(col("record.hdfs_path")).alias("file_path"),
        )
    )
    decodable = col("decodable")
    status = (
        when(col("file_path").isNull(), "no_path")
        .when(decodable.isNull(), "no_file")
        .when(~decodable, "undecodable")
        .otherwise("ok")
    )
    return salted_join(
        captions, scan_files(files, captions), "file_path", spread_by="line_no"
    ).select(
        "line_no",
        "image_id",
        "caption",
        status.alias("status"),
        when(decodable, col("width")).alias("width"),
        when(decodable, col("height")).alias("height"),
    )


def _last_entry_per_key(record: Column) -> Column:
    """Deduplicate map entries by key, keeping the last. Spark retains duplicate keys when parsing JSON."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _json_type(marked_value: Column) -> Column:
    first_character = substring(marked_value, 1, 1)
    json_type = when(first_character.isNull(), None)
    for character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(first_character == character, type_name)
    return json_type.otherwise("number")
