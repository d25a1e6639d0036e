"""Test reports against hand-computed results on small inputs with ties and boundary values. All names are synthetic."""

import json
from datetime import date

import pytest

from scanward.operators import captions
from scanward.plans import (
    examinations,
    patients,
    scoring,
    statistics,
    streams,
    worked_example,
    worklist,
)
from tests.support.awkward import make_object_id, label, make_timestamp, write_rows
from tests.support.compare import assert_same_rows

NAN = float("nan")


@pytest.fixture
def folder(tmp_path):
    """Provide a function that writes the given tables and returns their data directory."""

    def write_tables(**tables: list) -> str:
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, rows)
        return str(tmp_path)

    return write_tables


def make_case(
    serial: int, created_at, level: int = 0, disease: str = "Alpha", **columns
) -> dict:
    return {
        "prediction_id": make_object_id(created_at, serial),
        "predicted_label": label((disease, level)),
        **columns,
    }


def examined_fields(examined_at) -> dict:
    return {"examined": True, "examined_at": examined_at}


def assert_rows(df, *expected: tuple) -> None:
    assert_same_rows(df, [dict(zip(df.columns, row, strict=True)) for row in expected])


def test_reader_agreement(spark, folder):
    classes = [
        (1, "Alpha", 0.0, [0.0] * 64),
        (5, "", 0.0, [0.0] * 64),
        (7, "Beta", 0.0, [0.0] * 64),
    ]
    runs = [
        ([2.0, 0.0, 1.0], ["Alpha"]),
        ([0.0], ["Alpha"]),
        ([0.0, 0.0, NAN], []),
        ([1.0], ["alpha"]),
        ([9.0], None),
        (None, []),
    ]
    outputs = [
        {"output_id": n, "logits": logits, "confirmed": confirmed}
        for n, (logits, confirmed) in enumerate(runs)
    ]
    # Alpha's positives score 2 and 0, its negatives 0 and 1: two concordant pairs, one tied and one discordant.
    agreement_df = scoring.reader_agreement(
        spark, folder(model_classes=classes, model_outputs=outputs)
    )
    assert_rows(
        agreement_df, (1, "Alpha", 1, 1, 1, 1, 2.5 / 4), (7, "Beta", 0, 1, 0, 0, None)
    )


def test_time_to_examination(spark, folder):
    rows = [
        make_case(n, make_timestamp(2), 3, **examined_fields(make_timestamp(2, hours)))
        for n, hours in enumerate([0, 1, 1, 6, -1])
    ]
    rows += [
        make_case(5, make_timestamp(2), 3, examined=True),
        make_case(
            6, make_timestamp(2), 3, examined=False, examined_at=make_timestamp(3)
        ),
    ]
    rows += [
        make_case(
            7, make_timestamp(2), -1, **examined_fields(make_timestamp(2, minute=30))
        ),
        {"prediction_id": "imported", **examined_fields(make_timestamp(3))},
    ]
    waits_df = examinations.time_to_examination(spark, folder(predictions=rows))
    assert_rows(waits_df, (3, 4, 2.0, 1.0, 6.0, 6.0), (-1, 1, 0.5, 0.5, 0.5, 0.5))


def test_worklist_snapshots(spark, folder):
    # Midnight in the clinic's time zone is 17:00 UTC on the previous day.
    at_midnight = make_case(1, make_timestamp(1, 17), 1)
    tied = make_case(
        2, make_timestamp(1, -3), 0, **examined_fields(make_timestamp(2, 17))
    )
    after_midnight = make_case(3, make_timestamp(1, 17, second=36), 4)
    missing_examined_at = make_case(4, make_timestamp(1), 4, examined=True)
    data_dir = folder(
        predictions=[at_midnight, tied, after_midnight, missing_examined_at]
    )
    assert_rows(
        worklist.worklist_snapshots(
            spark, data_dir, first_day="2024-01-02", last_day="2024-01-03"
        ),
        (date(2024, 1, 2), 1, tied["prediction_id"], 0, 10.0),
        (date(2024, 1, 2), 2, at_midnight["prediction_id"], 1, 10.0),
        (date(2024, 1, 3), 1, after_midnight["prediction_id"], 4, 52.0),
        (date(2024, 1, 3), 2, at_midnight["prediction_id"], 1, 22.0),
    )


def test_backlog_by_hour(spark, folder):
    rows = [
        make_case(1, make_timestamp(1), 3, **examined_fields(make_timestamp(2, 1))),
        make_case(2, make_timestamp(2, 0, 59, 59), 2),
        make_case(3, make_timestamp(2, 1), 4, **examined_fields(make_timestamp(1))),
    ]
    rows += [make_case(4, make_timestamp(2, 3), 4), {"prediction_id": "imported"}]
    backlog_df = examinations.backlog_by_hour(
        spark, folder(predictions=rows), start=make_timestamp(2), hours=3
    )
    assert_rows(
        backlog_df,
        (make_timestamp(2), 1, 0, 2, 1),
        (make_timestamp(2, 1), 1, 2, 1, 0),
        (make_timestamp(2, 2), 0, 0, 1, 0),
    )


def test_dashboard_panels(spark, folder):
    top_findings = (
        [(0, "No Finding")]
        + [(3, "Beta")] * 3
        + [(4, "Alpha")] * 3
        + [(4, ""), (-1, "Error")]
    )
    rows = [
        make_case(n, make_timestamp(1), *finding)
        for n, finding in enumerate(top_findings)
    ] + [{"prediction_id": "bare"}]
    assert_rows(
        statistics.dashboard_panels(spark, folder(predictions=rows)),
        ("card", 1, "total", 10, None),
        ("card", 2, "normal", 1, None),
        ("card", 3, "severe", 7, None),
        ("card", 4, "diseases", 4, None),
        ("pie", 1, "Bình thường", 1, 13),
        ("pie", 2, "Nhẹ", 0, 0),
        ("pie", 3, "Trung bình", 0, 0),
        ("pie", 4, "Nghiêm trọng", 3, 38),
        ("pie", 5, "Rất nghiêm trọng", 4, 50),
        ("top", 1, "Alpha", 3, None),
        ("top", 2, "Beta", 3, None),
        ("top", 3, "Error", 1, None),
        ("top", 4, "No Finding", 1, None),
    )


def test_demographic_mismatches(spark, folder):
    registry = [("r2", "P1", "Other", 80, "M"), ("r1", "P1", "Krào", 40, "F")]
    demographics = {
        "same": ("KRÀO", 41.0, "m"),
        "unknown": ("", NAN, None),
        "name": ("Krào ", 39.0, "F"),
        "both": (None, 41.5, "M"),
    }
    rows = [
        {
            "prediction_id": key,
            "patient_id": "P1",
            "patient_name": name,
            "patient_age": age,
            "patient_sex": sex,
        }
        for key, (name, age, sex) in demographics.items()
    ]
    rows.append(
        {"prediction_id": "unregistered", "patient_id": "p1", "patient_sex": "M"}
    )
    mismatches_df = patients.demographic_mismatches(
        spark, folder(patients=registry, predictions=rows)
    )
    assert_rows(
        mismatches_df,
        ("name", "P1", "r1", True, False, False),
        ("both", "P1", "r1", False, True, True),
    )


def test_stream_overdue_cases(spark, folder):
    rows = [
        make_case(0, make_timestamp(1), 3),
        make_case(1, make_timestamp(1), 4),
        make_case(2, make_timestamp(30), 3),
        make_case(3, make_timestamp(1), 2),
        make_case(4, make_timestamp(1), 4, examined=True),
    ]
    ids = [row["prediction_id"] for row in rows]
    marks = [
        (0, True, make_timestamp(2)),
        (1, True, make_timestamp(2, micros=1)),
        (1, True, make_timestamp(1, micros=-1)),
        (1, False, make_timestamp(1, 5)),
    ]
    data_dir = folder(
        predictions=rows,
        examined_marks=[
            (n, ids[case_index], *rest) for n, (case_index, *rest) in enumerate(marks)
        ],
    )
    assert_rows(
        worked_example.stream_overdue_cases(spark, data_dir),
        (ids[0], 3, make_timestamp(2), make_timestamp(2), "in_time"),
        (ids[1], 4, make_timestamp(2), None, "overdue"),
        (ids[2], 3, make_timestamp(31), None, "pending"),
    )


def test_stream_patient_visits(spark, folder):
    events = [
        ("7", make_timestamp(1, 1, micros=1)),
        (7, make_timestamp(1)),
        ("7", make_timestamp(1, minute=30)),
        ("7", make_timestamp(1)),
        ("", make_timestamp(1)),
        (None, make_timestamp(1)),
    ]
    messages = [
        (offset, event_time, json.dumps({"Patient ID": patient_id}))
        for offset, (patient_id, event_time) in enumerate(events)
    ]
    visits_df = streams.stream_patient_visits(spark, folder(scan_messages=messages))
    assert_rows(
        visits_df,
        ("7", make_timestamp(1), make_timestamp(1, minute=30), 3),
        ("7", make_timestamp(1, 1, micros=1), make_timestamp(1, 1, micros=1), 1),
    )


def test_caption_schema_has_one_row_per_field_path(frame):
    lines = ['{"a": 1, "b": {"c.d": ["x", null]}}', '{"a": "x"}', "[1]", '{"cut']
    schema_df = captions.infer_schema(
        frame("caption_lines", *[{"line_text": line} for line in lines])
    )
    nested_fields = (
        (["b"], ["OBJECT"]),
        (["b", "c.d"], ["ARRAY"]),
        (["b", "c.d", None], ["STRING", "VOID"]),
    )
    assert_rows(schema_df, (["a"], ["BIGINT", "STRING"]), *nested_fields)
