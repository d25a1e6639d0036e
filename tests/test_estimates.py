"""Test sketch estimates against exact results, and evaluate models on held-out data."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from scanward.learning import finding_scorer, wait_model
from scanward.operators import sketches
from scanward.operators.scorers import LinearScorer
from scanward.operators.scoring import compute_class_probabilities
from scanward.plans import examinations, scoring
from scanward.plans import statistics as statistics_plans
from scanward.plans.worked_example import AS_OF, TRAINING_CUTOFF
from scanward.plans.examinations_sql import ACTUAL_WAITS
from scanward.plans.statistics_sql import EXACT_PATIENTS_PER_DISEASE, SORTED_OPEN_WAITS
from scanward.sources.tables import read_table
from tests.support.awkward import make_object_id, label, make_timestamp
from tests.support.brute_force import read_manifest_fields, pairwise_auc
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)


def test_patients_per_disease(spark, data_dir):
    exact_counts = fetch_sql_rows(EXACT_PATIENTS_PER_DISEASE, data_dir)
    assert_same_rows(
        statistics_plans.approx_patients_per_disease(spark, data_dir), exact_counts
    )


def test_high_cardinality_patient_estimates_ignore_duplicates(spark):
    predictions_df = spark.range(90_000, numPartitions=3).select(
        lit(make_object_id(make_timestamp(5))).alias("prediction_id"),
        col("id").cast("string").alias("patient_id"),
        lit(label(("Alpha", 1))).alias("predicted_label"),
    )
    estimates = collect_rows(sketches.estimate_patients_per_disease(predictions_df))
    assert [row["patient_estimate"] for row in estimates] == pytest.approx(
        [90_000] * 2, rel=0.05
    )
    assert_same_rows(
        sketches.estimate_patients_per_disease(
            predictions_df.union(predictions_df).coalesce(1)
        ),
        estimates,
    )


def test_wait_percentiles(spark, data_dir):
    waits = {
        row["level"]: row["waits"]
        for row in fetch_sql_rows(SORTED_OPEN_WAITS, data_dir)
    }
    rows = statistics_plans.approx_wait_percentiles(
        spark, data_dir, as_of=AS_OF
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (level, pct) for level in waits for pct in (50, 90, 99)
    )
    for level, pct, count, hours in rows:
        assert count == len(waits[level])
        assert (
            hours
            in waits[level][
                max((pct - 1) * count // 100 - 1, 0) : math.ceil(
                    (pct + 1) * count / 100
                )
            ]
        )


def test_finds_frequent_patients_when_cardinality_exceeds_sketch_capacity(spark):
    patient_id = expr(
        "string(IF(id % 2 = 0, -id, floor(pow(1000, pmod(xxhash64(id), 10000) / 10000))))"
    )
    predictions_df = spark.range(400_000, numPartitions=5).select(
        patient_id.alias("patient_id")
    )
    exact_counts = Counter(row["patient_id"] for row in collect_rows(predictions_df))
    frequent_patients = sketches.find_frequent_patients(predictions_df).collect()
    assert {key for key, count in exact_counts.items() if count >= 400} <= {
        row.patient_id for row in frequent_patients
    }
    for patient_id, estimate, total in frequent_patients:
        assert exact_counts[patient_id] >= 200
        assert abs(estimate - exact_counts[patient_id]) <= 200
        assert total == 400_000
    assert sketches.find_frequent_patients(
        predictions_df.filter("patient_id = ''")
    ).isEmpty()


def test_calibration_minimizes_regularized_log_loss(spark, data_dir):
    outputs = [
        row
        for row in read_table_rows(data_dir, "model_outputs")
        if row["confirmed"] is not None and row["logits"]
    ]
    classes = sorted(
        read_table_rows(data_dir, "model_classes"), key=lambda row: row["class_no"]
    )
    calibrations = (
        scoring.calibrate_probabilities(spark, data_dir).orderBy("class_no").collect()
    )
    class_indices = [index for index, row in enumerate(classes) if row["disease"]]
    for index, row in zip(class_indices, calibrations, strict=True):
        class_outputs = [output for output in outputs if len(output["logits"]) > index]
        cases = [
            (output["logits"][index], row.disease in output["confirmed"])
            for output in class_outputs
        ]
        logits, labels = np.array(
            [case for case in cases if case[0] is not None and math.isfinite(case[0])]
        ).T
        assert (row.case_count, row.positive_count) == (len(logits), labels.sum())
        residuals = 1 / (1 + np.exp(-row.slope * logits - row.intercept)) - labels
        assert [
            residuals @ logits + row.slope,
            residuals.sum() + row.intercept,
        ] == pytest.approx([0, 0], abs=1e-6)


def test_trained_scorer_generalizes_to_held_out_patients_and_can_be_loaded(
    spark, folders, out
):
    data_dir = folders["sample"]
    rows = scoring.train_finding_scorer(spark, data_dir, output_dir=out).collect()
    assert (
        pairwise_auc([row.probability for row in rows], [row.confirmed for row in rows])
        >= 0.9
    )

    loaded_scorer = LinearScorer.from_table(read_table(spark, out, "model_classes"))
    scored_rows = compute_class_probabilities(
        read_table(spark, data_dir, "image_files"), loaded_scorer
    ).collect()
    probabilities = {
        (row.file_path, row.disease): row.probability for row in scored_rows
    }
    decodable_paths = {path for path, _ in probabilities}
    labels_by_image = {
        fields[0]: fields[6].split("|")
        for fields in reversed(read_manifest_fields(data_dir))
        if fields[6] and f"/imaging/inbox/{fields[0]}" in decodable_paths
    }
    diseases = {
        disease for labels in labels_by_image.values() for disease in labels
    } - {"No Finding"}
    expected = [
        (image, disease, disease in labels)
        for image, labels in labels_by_image.items()
        for disease in diseases
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    in_sample_scores = [
        probabilities[f"/imaging/inbox/{image}", disease]
        for image, disease, _ in expected
    ]
    assert (
        pairwise_auc(in_sample_scores, [confirmed for _, _, confirmed in expected])
        >= 0.95
    )


def test_patient_labels_do_not_leak_into_held_out_predictions(spark):
    features = np.random.default_rng(0).random((60, 64)).tolist()

    def predict_for_first_patient(patient_diseases: list[str]):
        rows = [
            (
                f"{n % 20}-{n}",
                str(n % 20),
                patient_diseases if n % 20 == 0 else ["Alpha"][: vector[0] > 0.5],
                vector,
            )
            for n, vector in enumerate(features)
        ]
        schema = "image_index string, patient_id string, diseases array<string>, features array<double>"
        held_out_df = finding_scorer.train(spark.createDataFrame(rows, schema)).held_out
        return held_out_df.filter("image_index LIKE '0-%'").drop("confirmed")

    assert_same_rows(
        predict_for_first_patient([]), predict_for_first_patient(["Alpha"])
    )


def test_wait_model_outperforms_median_baseline(spark, folders):
    cutoff = TRAINING_CUTOFF.timestamp()
    cases = fetch_sql_rows(ACTUAL_WAITS, folders["sample"])
    positive_wait_cases = [case for case in cases if case["hours"] > 0]
    median = statistics.median(
        case["hours"] for case in positive_wait_cases if case["ended"] < cutoff
    )
    forecast_df = examinations.predict_examination_wait(
        spark, folders["sample"], cutoff=TRAINING_CUTOFF
    )
    predicted_hours = dict(forecast_df.drop("severity_level").collect())
    assert predicted_hours.keys() == {
        case["prediction_id"] for case in cases if case["created"] >= cutoff
    }

    held_out_cases = [case for case in positive_wait_cases if case["created"] >= cutoff]
    model_error = sum(
        abs(math.log(predicted_hours[case["prediction_id"]] / case["hours"]))
        for case in held_out_cases
    )
    assert model_error <= 0.75 * sum(
        abs(math.log(median / case["hours"])) for case in held_out_cases
    )


def test_training_excludes_waits_ending_at_or_after_cutoff(frame):
    before_cutoff = {
        "prediction_id": make_object_id(make_timestamp(20)),
        "examined": True,
        "examined_at": make_timestamp(20, 3),
    }
    at_cutoff = {
        "prediction_id": make_object_id(make_timestamp(20), 1),
        "examined": True,
        "examined_at": TRAINING_CUTOFF,
    }
    model_df = wait_model.fit_wait_model(
        frame("predictions", before_cutoff, at_cutoff), TRAINING_CUTOFF
    )
    assert [row.expected_hours for row in model_df.collect()] == pytest.approx(
        [3] * 144
    )
