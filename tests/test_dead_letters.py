"""Test dead-lettering of unscorable scan messages, and the table and folder image stores. Corrupt data is synthetic."""

import json
from pathlib import Path

import numpy as np
import pytest

from scanward.operators import images
from scanward.operators.scorers import OutputClass
from scanward.operators.scoring import Labeller
from scanward.plans import images as image_plans
from scanward.plans import streams
from scanward.sources.image_folder import ImageFolder
from scanward.sources.tables import Table, read_table
from tests.support.brute_force import parse_json_object, extract_file_path
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.pictures import (
    decode_with_spark,
    java_encode,
    encode_png,
    make_grid_image,
)


def expected_dead_letters(spark, data_dir: str, tmp_dir: Path) -> list[dict]:
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "image_files")
    }
    decoded_images = decode_with_spark(spark, files, tmp_dir)
    dead_letters = []
    for message in read_table_rows(data_dir, "scan_messages"):
        body = parse_json_object(message["payload"])
        path = extract_file_path(body) if body and body.get("hdfs_path") else None
        data = files.get(path)
        failure_checks = {
            "malformed": body is None,
            "no_path": path is None,
            "no_file": data is None,
            "empty_file": not data,
            "not_a_picture": not (data or b"").startswith(
                (b"\x89PNG\r\n\x1a\n", b"\xff\xd8")
            ),
            "undecodable": path not in decoded_images,
        }
        if cause := next(
            (cause for cause, failed in failure_checks.items() if failed), None
        ):
            size = None if data is None else len(data)
            dead_letters.append(
                message | {"file_path": path, "cause": cause, "byte_length": size}
            )
    return dead_letters


def make_image_files(frame, files: dict[str, bytes]):
    return frame(
        "image_files",
        *[{"file_path": path, "file_bytes": data} for path, data in files.items()],
    )


def test_failures_are_dead_lettered_with_cause_for_table_and_folder_stores(
    spark, data_dir, tmp_path_factory, out
):
    expected = expected_dead_letters(
        spark, data_dir, tmp_path_factory.mktemp("pictures")
    )
    dead_letters_df = streams.stream_dead_letters(spark, data_dir, output_dir=out)
    assert_same_rows(dead_letters_df.drop("detail"), expected)
    assert len({row["cause"] for row in expected}) >= 5 and all(
        row["detail"] for row in collect_rows(dead_letters_df)
    )
    assert read_table(spark, out, "predictions").count() == len(
        read_table_rows(data_dir, "scan_messages")
    )

    folder = ImageFolder(
        spark, str(tmp_path_factory.mktemp("single files")), mounted_at="/"
    )
    folder.land(read_table(spark, data_dir, "image_files"))
    assert_same_rows(
        streams.stream_dead_letters(spark, data_dir, image_folder=folder),
        dead_letters_df,
    )


def test_scorer_error_is_isolated_to_failing_image(frame):
    class FailingScorer:
        classes = [OutputClass(0, "Alpha")]

        def logits(self, image):
            return [1 / int(image[0, 0])]

    files = {
        f"/{intensity}.png": encode_png(make_grid_image([], background=intensity))
        for intensity in (0, 1)
    }
    labels = dict(
        Labeller(FailingScorer(), {})
        .label_files(make_image_files(frame, files))
        .collect()
    )
    assert (
        labels["/1.png"][0].disease == "Alpha"
        and "ZeroDivisionError" in labels["/0.png"][0].description
    )


def test_scanning_many_small_files_uses_bounded_task_count(spark, frame, tmp_path):
    folder = ImageFolder(spark, str(tmp_path))
    jpeg = java_encode(spark, make_grid_image([], side=32), "jpeg")
    folder.land(
        make_image_files(frame, {f"{tmp_path}/{n}/scan.jpg": jpeg for n in range(400)})
    )
    files_df = folder.read(spark)
    tracker = spark.sparkContext.statusTracker()
    original_conf = spark.conf.getAll

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "landed pictures")
    try:
        assert [row.width for row in images.scan_files(files_df).collect()] == [
            32
        ] * 400
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("landed pictures"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage)
        <= 3 * spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == original_conf


def test_distributed_folder_listing_includes_empty_files(spark, frame, tmp_path):
    jpeg = java_encode(spark, make_grid_image([], side=32), "jpeg")
    folder = ImageFolder(spark, str(tmp_path))
    png = encode_png(make_grid_image([], side=64))
    files = {
        "empty.png": b"",
        "note.txt": b"old",
        "a/b/ảnh 1+2.png": png,
        "a/12:30.jpg": jpeg,
    }
    invalid_path_files = {"a/../../escaped.png": b"x", "a//b.png": b"x"}
    written_df = folder.land(
        make_image_files(
            frame,
            {
                f"{tmp_path}/{name}": data
                for name, data in (files | invalid_path_files).items()
            },
        )
    )
    assert written_df.count() == len(files)
    folder.land(make_image_files(frame, {f"{tmp_path}/note.txt": b"newer"}))
    assert [file.read_bytes() for file in tmp_path.glob("_replaced/*/*")] == [b"old"]

    widths = dict(
        images.scan_files(folder.read(spark)).select("file_path", "width").collect()
    )
    assert widths == {
        f"{tmp_path}/{name}": width for name, width in zip(files, (-1, -1, 64, 32))
    }
    listing_df = image_plans.store_listing(
        spark, "unused", image_folder=str(tmp_path)
    ).orderBy("folder")
    assert [row[1:4] for row in listing_df.collect()] == [
        (2, 1, 5),
        (1, 1, len(jpeg)),
        (1, 1, len(png)),
    ]
