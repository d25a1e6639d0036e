import random
import re
import struct

import numpy as np
from pyspark.sql.functions import col

from scanward.functions.image_headers import parse_image_header
from scanward.imaging import pixels
from scanward.operators.uploads import validate_uploads
from tests.support.pictures import java_encode, encode_png

JPEG_SOI = b"\xff\xd8"
NO_HEADER = ("none", None, None)


def make_jpeg_segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def make_sof_segment(width: int, height: int, marker: int = 0xC0) -> bytes:
    return make_jpeg_segment(marker, struct.pack(">BHHB", 8, height, width, 1))


def collect_headers(spark, files: list[bytes | None]) -> list[tuple]:
    files_df = spark.createDataFrame(list(enumerate(files)), "place int, data binary")
    return [
        tuple(header)
        for _, header in sorted(
            files_df.select("place", parse_image_header(col("data"))).collect()
        )
    ]


def test_finds_jpeg_sof_after_any_number_of_segments(spark):
    # Synthetic files, some deliberately corrupted.
    sof = make_sof_segment(640, 480)
    header = ("jpeg", 640, 480)
    expected = {
        JPEG_SOI + sof: header,
        JPEG_SOI + make_sof_segment(640, 480, marker=0xC2): header,
        JPEG_SOI
        + make_jpeg_segment(0xE1, JPEG_SOI + make_sof_segment(16, 16))
        + sof: header,
        JPEG_SOI
        + make_jpeg_segment(0xC4, bytes(20))
        + make_jpeg_segment(0xC0, bytes(4))
        + sof: header,
        JPEG_SOI + make_jpeg_segment(0xE2, bytes(65_000)) * 3 + sof: header,
        JPEG_SOI + make_jpeg_segment(0xFE, b"") * 3000 + b"\xff" * 500 + sof: header,
        JPEG_SOI + make_jpeg_segment(0xDA, bytes(6)) + sof: NO_HEADER,
        JPEG_SOI + sof[:8]: NO_HEADER,
        JPEG_SOI + b"junk" + sof: NO_HEADER,
        JPEG_SOI: NO_HEADER,
        b"": NO_HEADER,
        None: NO_HEADER,
    }
    assert collect_headers(spark, list(expected)) == list(expected.values())


def test_validator_and_decoder_parse_same_header_from_corrupt_files(spark):
    # Synthetic images, truncated or with a single byte overwritten.
    rng = random.Random(0)
    samples = np.zeros((37, 50), np.uint8)
    files = []
    for original in (
        encode_png(samples)[:30],
        java_encode(spark, samples, "jpeg")[:110],
    ):
        files += [original[:length] for length in range(len(original) + 1)]
        for offset in range(len(original)):
            files += [
                original[:offset] + bytes([value]) + original[offset + 1 :]
                for value in (0, 1, 0xC0, 0xFF, rng.randrange(256))
            ]
    assert collect_headers(spark, files) == [pixels.read_header(data) for data in files]


def test_upload_validation_uses_no_python_udfs(frame, capsys):
    validate_uploads(frame("uploads", {"upload_id": 1})).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
