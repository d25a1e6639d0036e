"""Test the output of the maintenance and export jobs."""

import json
from scanward.operators.captions import infer_schema
from scanward.plans import images, intake, scoring
from scanward.sources.tables import read_table
from tests.support.brute_force import parse_json_object
from tests.support.compare import assert_same_rows, read_table_rows

STATE_COLUMNS = ("examined", "examined_at")


def test_image_lookup_writes_bytes_for_found_images(spark, folders, out):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(folders["awkward"], "image_files")
    }
    found_rows = (
        images.image_lookup(spark, folders["awkward"], output_dir=out)
        .filter("status = 'found'")
        .collect()
    )
    written_df = read_table(spark, out, "predicted_images").filter(
        "file_bytes IS NOT NULL"
    )
    expected = [
        {"image_index": row.image_index, "file_bytes": files[row.file_path]}
        for row in found_rows
    ]
    assert_same_rows(written_df.select("image_index", "file_bytes"), expected)


def test_malformed_messages_are_quarantined_unchanged(spark, folders, out):
    intake.message_parse(spark, folders["awkward"], output_dir=out)
    expected = [
        row
        for row in read_table_rows(folders["awkward"], "scan_messages")
        if parse_json_object(row["payload"]) is None
    ]
    assert_same_rows(read_table(spark, out, "malformed_messages"), expected)


def test_output_labels_preserve_accents_and_include_error_text(spark, folders, out):
    scoring.findings_from_outputs(spark, folders["awkward"], output_dir=out)
    labels = {
        row.output_id: row.label_json
        for row in read_table(spark, out, "output_labels").collect()
    }
    assert any('"description":"mô tả"' in label for label in labels.values())
    for output in read_table_rows(folders["awkward"], "model_outputs"):
        has_error_text = output["error_text"] in (
            json.loads(labels[output["output_id"]])[0]["description"] or ""
        )
        assert has_error_text == (output["logits"] is None)


def test_caption_profile_infers_schema(spark, folders, out):
    images.caption_profile(spark, folders["sample"], output_dir=out)
    schema = {
        tuple(path): types
        for path, types in read_table(spark, out, "caption_schema").collect()
    }
    assert all(
        "STRING" in schema[path]
        for path in [("Caption",), ("caption",), ("tags", None)]
    )
    assert schema["tags",] == ["ARRAY"]


def test_infer_schema_preserves_all_json_paths_and_types(frame):
    json_lines = [
        '{"a": 1, "a1.5": -2.50, "k\\": 7": "v\\": 1", "": [1e3, 123456789012345678901, null, true, "x", {"a": []}]}',
        '{"a" : "text, \\\\" , "deep": ' + "[" * 3 + '{"end": 0.25}' + "]" * 3 + "}",
        '{"cut": ',
        '{"bad": "\\q"}',
        "[1]",
    ]
    lines_df = frame(
        "caption_lines",
        *[{"line_no": n, "line_text": text} for n, text in enumerate(json_lines)]
    )
    assert {tuple(path): types for path, types in infer_schema(lines_df).collect()} == {
        ("a",): ["BIGINT", "STRING"],
        ("a1.5",): ["DECIMAL"],
        ('k": 7',): ["STRING"],
        ("",): ["ARRAY"],
        ("", None): ["BOOLEAN", "DECIMAL", "DOUBLE", "OBJECT", "STRING", "VOID"],
        ("", None, "a"): ["ARRAY"],
        **{("deep", *[None] * depth): ["ARRAY"] for depth in range(3)},
        ("deep", None, None, None): ["OBJECT"],
        ("deep", None, None, None, "end"): ["DECIMAL"],
    }
