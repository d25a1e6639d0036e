"""Test image processing and scoring against the JVM image decoders and a row-by-row reference scorer."""

import hashlib
import json
from collections import Counter

import pytest
from scanward.operators.scorers import LinearScorer, NetworkScorer
from scanward.operators.severity import NO_FINDING_GRADE
from scanward.plans import images, scoring, streams
from scanward.sources.tables import read_table
from tests.support import brute_force
from tests.support.brute_force import (
    ReferenceModel,
    as_text,
    parse_json_object,
    extract_file_path,
    stored_level,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.networks import to_onnx
from tests.support.pictures import decode_with_spark


@pytest.fixture(scope="module")
def files(data_dir):
    return {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "image_files")
    }


@pytest.fixture(scope="module")
def pictures(spark, files, tmp_path_factory):
    return decode_with_spark(spark, files, tmp_path_factory.mktemp("pictures"))


@pytest.fixture(scope="module")
def model(data_dir):
    return ReferenceModel(data_dir)


def test_image_scan(spark, data_dir, files, pictures):
    expected = []
    for path, file_bytes in files.items():
        height, width, channels = (
            pictures[path].shape if path in pictures else (-1, -1, -1)
        )
        expected.append(
            {
                "file_path": path,
                "byte_length": len(file_bytes),
                "decodable": path in pictures,
                "width": width,
                "height": height,
                "channels": channels,
                "usable": min(width, height) >= 224,
                "sample_sum": int(pictures[path].sum()) if path in pictures else None,
            }
        )
    assert_same_rows(images.image_scan(spark, data_dir), expected)


def test_image_preprocess(spark, data_dir, files, pictures, out):
    grayscale_images = {
        path: brute_force.prepared(image) for path, image in pictures.items()
    }
    expected = [
        {
            "file_path": path,
            "pixels_sha256": hashlib.sha256(pixels.tobytes()).hexdigest(),
            "min_value": int(pixels.min()) / 255,
            "max_value": int(pixels.max()) / 255,
            "mean_value": float(pixels.mean()) / 255,
        }
        for path, pixels in grayscale_images.items()
    ]
    assert_same_rows(images.image_preprocess(spark, data_dir, output_dir=out), expected)
    written_pixels = {
        row["file_path"]: row["pixels"]
        for row in collect_rows(read_table(spark, out, "prepared_images"))
    }
    assert all(
        written_pixels[path] == pixels.tobytes()
        for path, pixels in grayscale_images.items()
    )
    assert {
        row.file_path for row in read_table(spark, out, "undecodable_files").collect()
    } == files.keys() - pictures


def test_class_probabilities(spark, data_dir, pictures, model):
    expected = [
        {"file_path": path, **row}
        for path in pictures
        for row in model.probabilities(pictures[path])
    ]
    assert_same_rows(scoring.class_probabilities(spark, data_dir), expected)


def test_batch_scoring(spark, data_dir, files, pictures, model):
    rows = collect_rows(scoring.batch_score_images(spark, data_dir))
    assert sorted(row["file_path"] for row in rows) == sorted(files)
    for row in rows:
        expected = model.findings(pictures.get(row["file_path"]), 0.7)
        findings = json.loads(row["label_json"])
        assert "\\u" not in row["label_json"]
        assert row["finding_count"] == len(expected)
        assert (
            row["top_disease"],
            row["top_level"],
            row["top_probability"],
        ) == pytest.approx(expected[0])
        assert [(item["disease"], item["severity_level"]) for item in findings] == [
            item[:2] for item in expected
        ]
        for finding in findings:
            rule = (model.rules | {"No Finding": NO_FINDING_GRADE}).get(
                finding["disease"], finding
            )
            assert (finding["severity_name"], finding["description"]) == (
                rule["severity_name"],
                rule["description"],
            )


def test_onnx_export_matches_linear_scorer(spark, folders, tmp_path):
    linear = LinearScorer.from_table(
        read_table(spark, folders["tiny"], "model_classes")
    )
    (tmp_path / "network.onnx").write_bytes(to_onnx(linear))
    network = NetworkScorer.from_file(
        spark, str(tmp_path / "network.onnx"), [item.disease for item in linear.classes]
    )
    network_df, linear_df = (
        scoring.batch_score_images(spark, folders["tiny"], scorer=scorer).drop(
            "label_json"
        )
        for scorer in (network, linear)
    )
    assert_same_rows(network_df, linear_df, tolerance=1e-4)


def test_caption_images(spark, data_dir, files, pictures):
    expected = []
    for line in read_table_rows(data_dir, "caption_lines"):
        if (record := parse_json_object(line["line_text"])) is not None:
            path = extract_file_path(record)
            height, width, _ = pictures[path].shape if path in pictures else (None,) * 3
            status = (
                "ok"
                if path in pictures
                else "undecodable" if path in files else "no_file"
            )
            expected.append(
                {
                    "line_no": line["line_no"],
                    "image_id": as_text(record.get("image_id")),
                    "caption": record.get("caption"),
                    "status": status if record.get("hdfs_path") else "no_path",
                    "width": width,
                    "height": height,
                }
            )
    assert_same_rows(images.caption_images(spark, data_dir), expected)


def test_model_change_matrix(spark, data_dir, files, pictures, model):
    new_levels = {path: model.top(pictures.get(path))["top_level"] for path in files}
    matched_rows = [
        row
        for row in read_table_rows(data_dir, "predictions")
        if extract_file_path(row) in files
    ]
    case_counts = Counter(
        (stored_level(row), new_levels[extract_file_path(row)]) for row in matched_rows
    )
    open_counts = Counter(
        (stored_level(row), new_levels[extract_file_path(row)])
        for row in matched_rows
        if not row["examined"]
    )
    expected = [
        {
            "stored_level": old,
            "new_level": new,
            "case_count": count,
            "open_cases": open_counts[old, new],
        }
        for (old, new), count in case_counts.items()
    ]
    assert_same_rows(scoring.model_change_matrix(spark, data_dir), expected)


def test_feed_and_score(spark, data_dir, files, pictures, model):
    line_counts = Counter(
        f"/imaging/inbox/{fields[0]}"
        for fields in brute_force.read_manifest_fields(data_dir)
    )
    prediction_counts = Counter()
    image_counts = Counter()
    for path in line_counts.keys() & files:
        disease, level, _ = model.findings(pictures.get(path), 0.65)[0]
        prediction_counts[disease, level] += line_counts[path]
        image_counts[disease, level] += 1
    expected = [
        {
            "top_disease": disease,
            "top_level": level,
            "prediction_count": count,
            "image_count": image_counts[disease, level],
        }
        for (disease, level), count in prediction_counts.items()
    ]
    assert_same_rows(streams.feed_and_score(spark, data_dir), expected)


def test_rejects_threshold_outside_probability_range(spark, folders):
    with pytest.raises(ValueError, match="threshold"):
        scoring.batch_score_images(spark, folders["tiny"], threshold=65)
