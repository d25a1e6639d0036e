from datetime import timedelta

import pytest

from scanward.operators import patients, search
from scanward.plans.worked_example import AS_OF
from tests.support.awkward import NAN, make_object_id, label


def make_case(sequence_no: int, level: int, hours: float, **overrides) -> dict:
    created_at = AS_OF - timedelta(hours=hours)
    return {
        "prediction_id": make_object_id(created_at, sequence_no),
        "predicted_label": label(("Alpha", level)),
        **overrides,
    }


@pytest.mark.parametrize(
    ("operator", "arguments"),
    [
        (search.recent_page, {"limit": 101}),
        (search.recent_page, {"skip": -1}),
        (search.high_risk, {"threshold": 0}),
        (search.high_risk, {"threshold": 5}),
        (search.high_risk, {"limit": 2.5}),
    ],
)
def test_search_rejects_invalid_arguments(frame, operator, arguments):
    with pytest.raises(ValueError):
        operator(frame("predictions"), **arguments)


@pytest.mark.parametrize(
    "arguments", [{"limit": 0}, {"limit": 201}, {"skip": -1}, {"pattern": "(("}]
)
def test_patient_directory_rejects_invalid_arguments(frame, arguments):
    with pytest.raises(ValueError):
        patients.directory(frame("patients"), frame("predictions"), **arguments)


def test_keyset_and_offset_pagination_return_same_next_page(frame):
    predictions_df = frame("predictions", *[{"prediction_id": key} for key in "abcde"])
    for page_kwargs in ({"skip": 2}, {"before_id": "d"}):
        rows = (
            search.recent_page(predictions_df, limit=2, **page_kwargs)
            .orderBy("row_no")
            .collect()
        )
        assert [(row.prediction_id, row.total) for row in rows] == [("c", 5), ("b", 5)]


def test_find_by_images_returns_first_prediction(frame):
    rows = [
        {"prediction_id": key, "image_index": "a.png", "patient_age": NAN}
        for key in "213"
    ]
    predictions_df = frame("predictions", *rows)
    (first_prediction,) = search.find_by_images(predictions_df, ["a.png"]).collect()
    assert (first_prediction.prediction_id, first_prediction.patient_age) == ("1", None)
    assert search.find_by_images(predictions_df, ["A.png"]).isEmpty()


def test_profile_includes_paginated_prediction_history(frame):
    # The patient names are synthetic.
    records = [
        {"record_id": key, "patient_id": "7", "patient_name": f"Krào {key}"}
        for key in "ba"
    ]
    patients_df = frame("patients", *records)
    predictions_df = frame(
        "predictions", *[{"prediction_id": key, "patient_id": "7"} for key in "1234"]
    )
    (row,) = patients.build_profile(
        patients_df, predictions_df, "7", limit=2, skip=1
    ).collect()
    assert (row.patient_name, row.total_predictions) == ("Krào a", 4)
    assert [entry.prediction_id for entry in row.predictions] == ["3", "2"]
    assert patients.build_profile(patients_df, predictions_df, "8").isEmpty()
