"""Test ingestion from multiple topics and jobs into a shared results store."""

import csv
import json
import re
from pathlib import Path

from scanward.plans import streams
from scanward.sources.tables import read_table
from tests.support.brute_force import (
    ReferenceModel,
    as_text,
    parse_json_object,
    extract_file_path,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.pictures import decode_with_spark
from tests.test_intake import get_patient_ids_by_name, status


def test_ingests_three_sources_exactly_once_with_lineage(
    spark, data_dir, tmp_path_factory, out
):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "image_files")
    }
    patient_ids_by_name = get_patient_ids_by_name(data_dir)
    uploads = read_table_rows(data_dir, "uploads")
    source_records = {}
    for row in read_table_rows(data_dir, "scan_messages"):
        payload = parse_json_object(row["payload"]) or {}
        source_records["topic", row["msg_offset"]] = as_text(
            payload.get("Patient ID")
        ), extract_file_path(payload)
    for row in (row for row in uploads if status(row) == "accepted"):
        files[row["upload_id"]] = row["file_bytes"]
        known_id = row["patient_id"] or next(
            iter(patient_ids_by_name[row["patient_name"].lower()]), None
        )
        source_records["upload", row["upload_id"]] = known_id, row["upload_id"]
    for row in read_table_rows(data_dir, "manifest_lines"):
        image_name, _, patient_id, *_ = (
            next(csv.reader([row["line_text"]]), []) + [""] * 3
        )
        if f"/imaging/inbox/{image_name}" in files:
            source_records["feed", row["line_no"]] = (
                patient_id or None,
                f"/imaging/inbox/{image_name}",
            )
    decoded_images = decode_with_spark(
        spark, files, tmp_path_factory.mktemp("pictures")
    )
    model = ReferenceModel(data_dir)
    expected = [
        {
            "source": source,
            "source_id": source_id,
            "known_patient_id": patient_id,
            "failed": file_key not in decoded_images,
        }
        | model.top(decoded_images.get(file_key))
        for (source, source_id), (patient_id, file_key) in source_records.items()
    ]

    results_df = streams.shared_store_ingest(spark, data_dir, store_dir=out)
    assert_same_rows(results_df.drop("prediction_id"), expected)
    ids = sorted(row["prediction_id"] for row in collect_rows(results_df))
    assert len(set(ids)) == len(source_records) and all(
        re.fullmatch("[0-9a-f]{24}", key) for key in ids
    )
    assert (
        sorted(
            row.prediction_id for row in spark.read.parquet(f"{out}/archive").collect()
        )
        == ids
    )
    accepted_count = sum(source == "upload" for source, _ in source_records)
    assert (
        read_table(spark, out, "rejected_uploads").count()
        == len(uploads) - accepted_count
    )

    stored_paths = set(Path(out, "images").rglob("*"))
    assert_same_rows(
        streams.shared_store_ingest(spark, data_dir, store_dir=out), results_df
    )
    assert set(Path(out, "images").rglob("*")) == stored_paths
