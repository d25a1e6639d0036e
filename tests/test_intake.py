"""Tests for upload ingestion and the manifest feed. All patient names are fictional."""

import json
import re
import struct
from collections import defaultdict

import pytest

from scanward.jobs.feed import feed_manifest
from scanward.jobs.intake import ingest_uploads
from scanward.operators.uploads import find_duplicate_uploads, resolve_patients
from scanward.plans import images, intake, streams
from scanward.sources.image_store import ImageStore
from scanward.sources.tables import read_table
from tests.support.awkward import make_timestamp
from tests.support.brute_force import ReferenceModel
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.pictures import decode_with_spark, encode_png, make_grid_image


def parse_image_header(data: bytes | None) -> tuple:
    data = data or b""
    if data.startswith(b"\x89PNG") and len(data) >= 24:
        return "png", *struct.unpack(">II", data[16:24])
    if data.startswith(b"\xff\xd8") and (
        sof_match := re.search(rb"\xff\xc0\x00\x0b\x08(....)", data, re.DOTALL)
    ):
        return "jpeg", *struct.unpack(">HH", sof_match[1])[::-1]
    return "none", None, None


def status(upload: dict) -> str:
    image_format, width, height = parse_image_header(upload["file_bytes"])
    violations = {
        "age": not 0 <= (upload["patient_age"] or 0) <= 150,
        "follow_up": (upload["follow_up"] or 0) < 0,
        "identity": not upload["patient_id"] and not upload["patient_name"],
        "sex": upload["patient_sex"] not in ("M", "F", "", None),
        "size": len(upload["file_bytes"] or b"") > 10485760,
        "extension": not (upload["file_name"] or "")
        .lower()
        .endswith((".png", ".jpg", ".jpeg")),
        "content_type": upload["content_type"] not in ("image/png", "image/jpeg"),
        "unreadable": image_format == "none",
        "dimensions": min(width or 0, height or 0) < 224,
    }
    return next((rule for rule, failed in violations.items() if failed), "accepted")


def get_patient_ids_by_name(data_dir: str) -> dict[str, list[str]]:
    ids_by_name = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "patients"), key=lambda row: row["record_id"]
    ):
        ids_by_name[row["patient_name"].lower()].append(row["patient_id"])
    return ids_by_name


def assert_one_unused_id_per_name(
    name_id_pairs: set[tuple[str, str]], data_dir: str
) -> None:
    ids = {patient_id for _, patient_id in name_id_pairs}
    assert (
        len(name_id_pairs) == len(ids) == len({name for name, _ in name_id_pairs}) > 0
    )
    assert all(re.fullmatch(r"P\d{11}", patient_id) for patient_id in ids)
    assert not ids & {
        row["patient_id"] for row in read_table_rows(data_dir, "patients")
    }


def test_upload_image_headers(spark, data_dir):
    valid_combinations = {
        ("png", ".png", "image/png"),
        ("jpeg", ".jpg", "image/jpeg"),
        ("jpeg", ".jpeg", "image/jpeg"),
    }
    expected = []
    for upload in read_table_rows(data_dir, "uploads"):
        row = dict(
            zip(
                ("image_format", "width", "height"),
                parse_image_header(upload["file_bytes"]),
            )
        )
        file_name = upload["file_name"] or ""
        extension = (
            file_name[file_name.rindex(".") :].lower() if "." in file_name else None
        )
        row["declared_right"] = (
            row["image_format"],
            extension,
            upload["content_type"],
        ) in valid_combinations
        expected.append(
            row | {"upload_id": upload["upload_id"], "extension": extension}
        )
    assert_same_rows(intake.upload_image_headers(spark, data_dir), expected)


def test_patient_resolution(spark, data_dir, out):
    ids_by_name = get_patient_ids_by_name(data_dir)
    first_upload_by_name = {}
    expected = []
    uploads = {row["upload_id"]: row for row in read_table_rows(data_dir, "uploads")}
    for upload in sorted(
        uploads.values(), key=lambda row: (row["received_at"], row["upload_id"])
    ):
        if upload["patient_name"] and not upload["patient_id"]:
            ids = ids_by_name[upload["patient_name"].lower()]
            is_first = (
                not ids
                and first_upload_by_name.setdefault(
                    upload["patient_name"].lower(), upload
                )
                is upload
            )
            expected.append(
                {
                    "upload_id": upload["upload_id"],
                    "outcome": (
                        "matched" if ids else "created" if is_first else "reused"
                    ),
                    "candidates": len(set(ids)),
                    "matched_patient_id": ids[0] if ids else None,
                }
            )
    resolved_df = intake.upload_patient_resolution(spark, data_dir, output_dir=out)
    assert_same_rows(resolved_df.drop("new_patient_id"), expected)
    rows = resolved_df.collect()
    assert all(
        (row.new_patient_id is None) == (row.outcome == "matched") for row in rows
    )
    name_id_pairs = {
        (uploads[row.upload_id]["patient_name"].lower(), row.new_patient_id)
        for row in rows
        if row.new_patient_id
    }
    assert_one_unused_id_per_name(name_id_pairs, data_dir)

    patient_columns = ("patient_name", "patient_age", "patient_sex")
    expected_patients = [
        {"patient_id": dict(name_id_pairs)[name]}
        | {key: row[key] for key in patient_columns}
        for name, row in first_upload_by_name.items()
    ]
    assert_same_rows(
        read_table(spark, out, "new_patients").select("patient_id", *patient_columns),
        expected_patients,
    )


def test_colliding_patient_ids_are_regenerated(frame):
    registry_df = frame(
        "patients",
        *[{"record_id": str(n), "patient_id": f"P{n:02d}"} for n in range(0, 100, 4)],
    )
    uploads_df = frame(
        "uploads", *[{"upload_id": n, "patient_name": f"Khách {n}"} for n in range(25)]
    )
    ids = [
        int(row.new_patient_id[1:])
        for row in resolve_patients(uploads_df, registry_df, id_digits=2).collect()
    ]
    assert len(set(ids)) == 25
    assert all(number % 4 for number in ids)


def test_intake_stores_and_publishes_accepted_uploads_idempotently(
    spark, data_dir, out
):
    uploads = {row["upload_id"]: row for row in read_table_rows(data_dir, "uploads")}
    ids_by_name = get_patient_ids_by_name(data_dir)
    results = collect_rows(intake.upload_intake(spark, data_dir, output_dir=out))
    assert_same_rows(intake.upload_intake(spark, data_dir, output_dir=out), results)
    assert {row["upload_id"]: row["status"] for row in results} == {
        upload_id: status(row) for upload_id, row in uploads.items()
    }

    expected_files = []
    expected_messages = []
    new_patients = set()
    for row in results:
        upload = uploads[row["upload_id"]]
        if row["status"] != "accepted":
            assert [
                row[name]
                for name in (
                    "known_patient_id",
                    "new_patient_id",
                    "folder",
                    "image_index",
                )
            ] == [None] * 4
            continue
        name = (upload["patient_name"] or "").lower()
        assert row["known_patient_id"] == (
            upload["patient_id"] or next(iter(ids_by_name[name]), None)
        )
        assert (row["known_patient_id"] is None) != (row["new_patient_id"] is None)
        assert row["folder"] == upload["received_at"].strftime("batch_%Y%m%d_%H%M%S")
        assert row["image_index"].rsplit(".")[-1] == upload["file_name"].rsplit(".")[-1]
        new_patients |= (
            {(name, row["new_patient_id"])} if row["new_patient_id"] else set()
        )
        path = f"/imaging/images/{row['folder']}/{row['image_index']}"
        expected_files.append({"file_path": path, "file_bytes": upload["file_bytes"]})
        expected_messages.append(
            {
                "Image Index": row["image_index"],
                "Follow-up #": upload["follow_up"] or 0,
                "Patient ID": row["new_patient_id"] or row["known_patient_id"],
                "Patient Name": upload["patient_name"],
                "Patient Age": upload["patient_age"],
                "Patient Sex": upload["patient_sex"],
                "hdfs_path": path,
                "timestamp": upload["received_at"]
                .isoformat(timespec="milliseconds")
                .replace("+00:00", "Z"),
            }
        )
    assert_one_unused_id_per_name(new_patients, data_dir)
    assert_same_rows(
        read_table(spark, out, "image_files").drop("modified_at"), expected_files
    )
    assert_same_rows(
        [
            json.loads(row.payload)
            for row in read_table(spark, out, "scan_messages").collect()
        ],
        expected_messages,
    )
    assert read_table(spark, out, "patients").count() == len(
        read_table_rows(data_dir, "patients")
    ) + len(new_patients)
    assert read_table(spark, out, "rejected_uploads").count() == len(uploads) - len(
        expected_files
    )


def test_intake_matches_patient_created_by_previous_run(spark, frame, out):
    png_bytes = encode_png(make_grid_image([]))
    base_upload = {
        "received_at": make_timestamp(1),
        "file_name": "a.png",
        "content_type": "image/png",
        "file_bytes": png_bytes,
    }
    first_upload = base_upload | {"upload_id": 1, "patient_name": "Người Mới"}
    second_upload = base_upload | {"upload_id": 2, "patient_name": "NGƯỜI MỚI"}
    created_id = (
        ingest_uploads(frame("uploads", first_upload), frame("patients"), out)
        .verdicts.first()
        .new_patient_id
    )
    second_run = ingest_uploads(
        frame("uploads", first_upload, second_upload), frame("patients"), out
    )
    assert second_run.messages_sent == 1
    assert (
        second_run.verdicts.filter("upload_id = 2").first().known_patient_id
        == created_id
    )
    assert [row.patient_id for row in read_table(spark, out, "patients").collect()] == [
        created_id
    ]


def test_upload_predictions_match_reference_model(spark, data_dir, tmp_path):
    uploads = read_table_rows(data_dir, "uploads")
    accepted_files = {
        row["upload_id"]: row["file_bytes"]
        for row in uploads
        if status(row) == "accepted"
    }
    decoded_images = decode_with_spark(spark, accepted_files, tmp_path)
    model = ReferenceModel(data_dir)
    expected = [
        {
            "upload_id": upload_id,
            "image_format": parse_image_header(data)[0],
            "failed": upload_id not in decoded_images,
        }
        | model.top(decoded_images.get(upload_id))
        for upload_id, data in accepted_files.items()
    ]
    actual = collect_rows(streams.upload_to_prediction(spark, data_dir))
    for image_format, tolerance in (("png", 1e-9), ("jpeg", 0.01)):
        actual_subset, expected_subset = (
            [row for row in rows if row["image_format"] == image_format]
            for rows in (actual, expected)
        )
        assert_same_rows(actual_subset, expected_subset, tolerance)


def test_feed_reports_missing_images_overwrites_files_and_publishes_once(
    spark, frame, out
):
    lines = [
        'a.png,1,7,"Krào, Ba",058Y,F,Alpha|Beta',
        "gone.png",
        "  ",
        "a.png",
        "a.png",
        ",1",
    ]
    manifest_df = frame(
        "manifest_lines",
        *[{"line_no": 10 * n, "line_text": text} for n, text in enumerate(lines)],
    )

    def run_feed(content: bytes):
        inbox_df = frame(
            "image_files", {"file_path": "/imaging/inbox/a.png", "file_bytes": content}
        )
        return feed_manifest(manifest_df, inbox_df, out, batch_size=2)

    first_run = run_feed(b"old")
    assert first_run.messages_sent == 3
    assert sorted(map(tuple, first_run.missing_images.collect())) == [
        (10, 1, "gone.png"),
        (50, 3, None),
    ]
    assert run_feed(b"new").messages_sent == 0
    expected_files = [
        {"file_path": f"/imaging/images/batch_00{n}/a.png", "file_bytes": b"new"}
        for n in (1, 2)
    ]
    assert_same_rows(ImageStore(spark, out).read().drop("modified_at"), expected_files)
    assert images.image_scan(spark, out).count() == len(expected_files)

    messages = read_table(spark, out, "scan_messages").orderBy("msg_offset").collect()
    assert [row.msg_offset for row in messages] == [1, 2, 3]
    assert json.loads(messages[0].payload) == {
        "Image Index": "a.png",
        "Follow-up #": 1,
        "Patient ID": "7",
        "Patient Name": "Krào, Ba",
        "Patient Age": None,
        "Patient Sex": "F",
        "hdfs_path": "/imaging/images/batch_001/a.png",
        "Finding Labels": "Alpha|Beta",
    }


def test_duplicate_uploads_are_reported_and_excluded_from_intake(spark, data_dir, out):
    ids_by_name = get_patient_ids_by_name(data_dir)
    upload_ids_by_dedup_key = defaultdict(list)
    expected = []
    uploads = sorted(
        read_table_rows(data_dir, "uploads"),
        key=lambda row: (row["received_at"], row["upload_id"]),
    )
    for upload in (upload for upload in uploads if status(upload) == "accepted"):
        name = (upload["patient_name"] or "").lower()
        known_id = upload["patient_id"] or next(iter(ids_by_name[name]), None)
        previous_ids = upload_ids_by_dedup_key[
            known_id, name if known_id is None else None, upload["file_bytes"]
        ]
        if previous_ids:
            duplicate_fields = {
                "original_upload_id": previous_ids[0],
                "repeat_no": len(previous_ids),
                "known_patient_id": known_id,
            }
            expected.append(
                {
                    "upload_id": upload["upload_id"],
                    "received_at": upload["received_at"],
                    **duplicate_fields,
                }
            )
        previous_ids.append(upload["upload_id"])
    assert_same_rows(
        intake.double_submissions(spark, data_dir, output_dir=out), expected
    )

    statuses_df = intake.upload_intake(
        spark, data_dir, hold_back=True, output_dir=out
    ).select("upload_id", "status")
    expected_statuses = {row["upload_id"]: status(row) for row in uploads} | {
        row["upload_id"]: "held_back" for row in expected
    }
    assert dict(statuses_df.collect()) == expected_statuses
    accepted_count = list(expected_statuses.values()).count("accepted")
    assert (
        read_table(spark, out, "image_files").count()
        == read_table(spark, out, "scan_messages").count()
        == accepted_count
    )


def test_intake_does_not_exclude_reported_duplicates_by_default(spark, folders, out):
    assert not intake.double_submissions(
        spark, folders["sample"], output_dir=out
    ).isEmpty()
    statuses_df = intake.upload_intake(spark, folders["sample"], output_dir=out).select(
        "upload_id", "status"
    )
    uploads = read_table_rows(folders["sample"], "uploads")
    assert dict(statuses_df.collect()) == {
        row["upload_id"]: status(row) for row in uploads
    }


def test_duplicate_detection_requires_same_patient_by_id_or_name(frame):
    base_upload = {
        "received_at": make_timestamp(1),
        "file_name": "a.png",
        "content_type": "image/png",
        "file_bytes": encode_png(make_grid_image([])),
    }
    identities = [
        ("P1", None),
        ("", "KRÀO"),
        (None, "P1"),
        (None, "p1"),
        ("P2", "Krào"),
        ("P1", "Other"),
    ]
    rows = [
        base_upload | {"upload_id": n, "patient_id": patient_id, "patient_name": name}
        for n, (patient_id, name) in enumerate(identities)
    ]
    registry_df = frame(
        "patients", {"record_id": "1", "patient_id": "P1", "patient_name": "Krào"}
    )
    duplicates_df = find_duplicate_uploads(frame("uploads", *rows), registry_df).drop(
        "received_at"
    )
    assert sorted(duplicates_df.collect()) == [
        (1, 0, 1, "P1"),
        (3, 2, 1, None),
        (5, 0, 2, "P1"),
    ]
