import csv
import io
import json
from datetime import datetime, timedelta
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from scanward.functions import clock
from scanward.functions.messages import (
    MESSAGE_COLUMNS,
    encode_message,
    with_message_fields,
)
from scanward.functions.numbers import percent, nullify_non_finite
from scanward.operators.manifest import parse_manifest
from tests.support.awkward import INF, NAN, make_timestamp
from tests.support.compare import assert_same_rows, collect_rows

few_large_examples = settings(max_examples=5, deadline=None, database=None)
one_line_text = st.text(
    st.characters(min_codepoint=32, max_codepoint=0x1EFF) | st.sampled_from('",\\| '),
    max_size=8,
)


def test_percent_rounds_half_up_and_handles_large_counts(spark):
    counts_df = spark.createDataFrame(
        [(1, 16), (0, 0), (1, 3), (10**12 + 5 * 10**9, 10**13)],
        "part bigint, whole bigint",
    )
    assert [
        row[0] for row in counts_df.select(percent(col("part"), col("whole"))).collect()
    ] == [6.3, 0, 33.3, 10.1]


def test_nullify_non_finite_handles_nested_types(spark):
    schema = (
        "`a.b` double, list array<struct<x:float,name:string>>, map map<string,double>"
    )
    nested_df = spark.createDataFrame(
        [(NAN, [(INF, "kept"), None, (1.5, None)], {"k": -INF})], schema
    )
    assert collect_rows(nullify_non_finite(nested_df)) == [
        {
            "a.b": None,
            "list": [{"x": None, "name": "kept"}, None, {"x": 1.5, "name": None}],
            "map": [("k", None)],
        }
    ]


def test_clock_functions_ignore_session_time_zone(spark):
    timestamp = make_timestamp(9, 17, 0, 5)
    created_at = clock.creation_time(
        clock.make_object_id(lit(timestamp + timedelta(microseconds=999)), lit(-1))
    )
    df = spark.range(1).select(
        unix_seconds(created_at),
        clock.utc_date(created_at),
        clock.local_date(created_at),
        clock.format_utc_timestamp(created_at),
    )
    assert tuple(df.first()) == (
        timestamp.timestamp(),
        make_timestamp(9).date(),
        make_timestamp(10).date(),
        "20240109_170005",
    )
    assert clock.to_epoch_seconds(
        datetime(2024, 1, 9, 17)
    ) == clock.local_midnight_epoch("2024-01-10")


@pytest.mark.parametrize(
    "day", ["2024-1-8", "20240108", "08/01/2024", "2024-02-30", "2024-01-08\n", ""]
)
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        clock.parse_day(day)


@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.integers(-(2**31), 2**31 - 1)),
        min_size=20,
    )
)
@few_large_examples
def test_message_round_trip(spark, patients):
    rows = [
        dict.fromkeys(MESSAGE_COLUMNS, text) | {"patient_age": age}
        for text, age in patients
    ]
    schema = ", ".join(
        f"{name} {'int' if name == 'patient_age' else 'string'}"
        for name in MESSAGE_COLUMNS
    )
    encoded_df = spark.createDataFrame(rows, schema).select(
        encode_message().alias("payload")
    )
    assert all(len(json.loads(row.payload)) == 7 for row in encoded_df.collect())
    assert_same_rows(with_message_fields(encoded_df).select(*MESSAGE_COLUMNS), rows)


@given(st.lists(st.tuples(one_line_text, one_line_text, one_line_text), min_size=50))
@few_large_examples
def test_manifest_fields_round_trip(frame, entries):
    lines = []
    for line_no, (image_index, patient_id, name) in enumerate(entries):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            [image_index, 1, patient_id, name]
        )
        lines.append({"line_no": line_no, "line_text": buffer.getvalue()})
    parsed_rows = (
        parse_manifest(frame("manifest_lines", *lines)).orderBy("line_no").collect()
    )
    assert [
        (row.image_index or "", row.patient_id or "", row.patient_name or "")
        for row in parsed_rows
    ] == entries


def test_message_parsing_validates_full_payload_and_preserves_raw_values(spark):
    expected = {
        '{"Patient ID":"a"},null] junk': (True, None),
        '{"Patient ID":"a"} , null ]': (True, None),
        '{"Patient ID":"a", "other": [NaN, null]}': (False, "a"),
        r'{"Patient ID":"\"NaN\""}': (False, '"NaN"'),
        '{"Patient ID": NaN}': (False, "NaN"),
        '{"Patient ID": 1e3 , "Patient Age": 4}': (False, "1e3"),
        '{"Patient ID": 12345678901234567890.5}': (False, "12345678901234567890.5"),
        '{"Patient ID": 007}': (True, None),
        r'{"Patient ID": "{\"Patient ID\": 1}"}': (False, '{"Patient ID": 1}'),
    }
    parsed_df = with_message_fields(
        spark.createDataFrame([(payload,) for payload in expected], "payload string")
    )
    assert {
        row.payload: (row.malformed, row.patient_id) for row in parsed_df.collect()
    } == expected
