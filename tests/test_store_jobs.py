"""Test jobs that consume upstream job output against row-by-row reference implementations."""

import hashlib
import json
import re
from collections import Counter
from pathlib import Path

import pytest
from scanward.plans import examinations_sql, images, worked_example
from scanward.plans.worked_example import AS_OF
from scanward.sources.store import Store
from scanward.sources.tables import read_table
from scanward.streaming.store_monitor import StoreMonitor
from tests.support.brute_force import (
    ReferenceModel,
    extract_file_path,
    parse_findings,
    stored_level,
)
from tests.support.compare import fetch_sql_rows, read_table_rows
from tests.support.pictures import decode_with_spark


@pytest.fixture(scope="module")
def files(data_dir) -> dict[str, bytes]:
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "image_files")
    }


@pytest.fixture(scope="module")
def findings_at(spark, data_dir, files, tmp_path_factory):
    model = ReferenceModel(data_dir)
    decoded_images = decode_with_spark(
        spark, files, tmp_path_factory.mktemp("pictures")
    )
    return lambda row: model.findings(decoded_images.get(extract_file_path(row)), 0.65)


def test_monitor_publishes_expected_counts_after_each_stage(
    spark, data_dir, findings_at, out
):
    exam_states = {
        row["prediction_id"]: row
        for row in fetch_sql_rows(examinations_sql.APPLY_EXAMINED_MARKS, data_dir)
    }
    alerted_ids, expected = set(), []
    for stage in ("loaded", "marked", "rescored"):
        counts = Counter(
            {
                (metric, str(level)): 0
                for metric in ("severity", "open")
                for level in range(5)
            }
        )
        for row in read_table_rows(data_dir, "predictions"):
            prediction_id, findings = row["prediction_id"], parse_findings(
                row["predicted_label"]
            )
            is_open = not (row if stage == "loaded" else exam_states[prediction_id])[
                "examined"
            ]
            if (
                stage == "rescored"
                and stored_level(row) == -1
                and findings_at(row)[0][1] != -1
            ):
                findings = [
                    {"disease": disease, "severity_level": level}
                    for disease, level, _ in findings_at(row)
                ]
            levels = [int(finding.get("severity_level") or 0) for finding in findings]
            created_epoch = (
                int(prediction_id[:8], 16)
                if re.fullmatch("[0-9a-fA-F]{24}", prediction_id)
                else 0
            )
            counts.update(
                {
                    ("total", "all"): 1,
                    ("recent", "all"): created_epoch >= AS_OF.timestamp() - 86400,
                }
            )
            if findings and levels[0] in range(5):
                counts.update(
                    {("severity", str(levels[0])): 1, ("open", str(levels[0])): is_open}
                )
            if findings and findings[0].get("disease") != "":
                counts["disease", findings[0].get("disease") or "Unknown"] += 1
            alerted_ids |= (
                {prediction_id} if is_open and max(levels, default=0) >= 3 else set()
            )
        counts["alerts", "all"] = len(alerted_ids)
        expected += [
            (stage, *metric_key, count) for metric_key, count in counts.items()
        ]

    assert sorted(
        worked_example.live_store_monitor(spark, data_dir, output_dir=out).collect()
    ) == sorted(expected)
    restarted_monitor = StoreMonitor(Store(spark, out), out)
    restarted_monitor.run(None, AS_OF)
    assert sorted(restarted_monitor.read().collect()) == sorted(
        row[1:] for row in expected if row[0] == "rescored"
    )


def test_named_image_lookup_returns_bytes_or_failure_status(
    spark, data_dir, files, out
):
    first_predictions = {
        row["image_index"]: row
        for row in sorted(
            read_table_rows(data_dir, "predictions"),
            key=lambda row: row["prediction_id"],
        )[::-1]
    }

    def get_expected_status(name: str) -> str:
        if name not in first_predictions:
            return "not_found"
        file_bytes = files.get(extract_file_path(first_predictions[name]))
        return (
            "no_path"
            if not first_predictions[name]["hdfs_path"]
            else (
                "no_file"
                if file_bytes is None
                else "found" if file_bytes else "empty_file"
            )
        )

    names = list(
        {
            get_expected_status(name): name
            for name in [*filter(None, first_predictions), "unknown.png"]
        }.values()
    )
    rows_by_name = {
        row.image_index: row
        for row in images.named_image_lookup(
            spark, data_dir, names=names * 2, output_dir=out
        ).collect()
    }
    written_bytes = dict(
        read_table(spark, out, "named_images")
        .select("image_index", "file_bytes")
        .collect()
    )
    assert len(names) >= 4 and sorted(rows_by_name) == sorted(written_bytes) == sorted(
        names
    )
    for name, row in rows_by_name.items():
        file_bytes = (
            files[extract_file_path(first_predictions[name])]
            if get_expected_status(name) == "found"
            else None
        )
        assert (row.status, row.prediction_id) == (
            get_expected_status(name),
            first_predictions.get(name, {}).get("prediction_id"),
        )
        assert (written_bytes[name], row.content_sha256) == (
            file_bytes,
            file_bytes and hashlib.sha256(file_bytes).hexdigest(),
        )
