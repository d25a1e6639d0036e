import struct
import tracemalloc
import zlib
from contextlib import suppress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from scanward.imaging import pixels, png
from scanward.operators import images
from tests.support import brute_force
from tests.support.pictures import decode_with_spark, java_encode, encode_png

shapes = st.tuples(st.integers(1, 12), st.integers(1, 12), st.integers(1, 4))
filter_cycles = st.lists(st.integers(0, 4), min_size=1, max_size=6)


def make_noise_image(*shape: int) -> np.ndarray:
    return np.random.default_rng(0).integers(0, 256, shape, dtype=np.uint8)


def decode_png_samples(data: bytes) -> np.ndarray:
    return np.concatenate(list(png.iter_bands(data)))


def stored(frame, files: dict[str, bytes]):
    return frame(
        "image_files",
        *[{"file_path": path, "file_bytes": data} for path, data in files.items()],
    )


@given(
    arrays(np.uint8, shapes),
    filter_cycles,
    st.sampled_from([7, 10**6]),
    st.sampled_from([1, 5, 2048]),
)
@settings(deadline=None, database=None)
def test_png_round_trip(samples, filters, chunk_bytes, band_rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(png, "BAND_ROWS", band_rows)
        decoded = decode_png_samples(
            encode_png(samples, filters, chunk_bytes=chunk_bytes)
        )
    np.testing.assert_array_equal(
        decoded, samples[:, :, : 3 if samples.shape[2] >= 3 else 1]
    )


@pytest.mark.parametrize("bytes_per_diagonal", [0, 10**6])
@given(arrays(np.uint8, shapes), filter_cycles, st.sampled_from([1, 5, 2048]))
@settings(deadline=None, database=None)
def test_row_and_diagonal_unfiltering_handle_mixed_filters(
    bytes_per_diagonal, samples, filters, band_rows
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(png, "BAND_ROWS", band_rows)
        patch.setattr(png, "_BYTES_PER_DIAGONAL", bytes_per_diagonal)
        decoded = decode_png_samples(encode_png(samples, filters))
    np.testing.assert_array_equal(
        decoded, samples[:, :, : 3 if samples.shape[2] >= 3 else 1]
    )


@pytest.mark.parametrize(
    ("filters", "spared"),
    [
        ((3, 0, 1, 4, *[2] * 36), "_undo_by_diagonals"),
        ((3, 4, 4, 1, 0, 2), "_undo_by_rows"),
    ],
)
def test_diagonal_unfiltering_is_used_only_for_many_average_or_paeth_rows(
    monkeypatch, filters, spared
):
    monkeypatch.delattr(png, spared)
    np.testing.assert_array_equal(
        decode_png_samples(encode_png(make_noise_image(200, 300, 3), filters)),
        make_noise_image(200, 300, 3),
    )


@pytest.mark.parametrize("unknown_filter", [5, 255])
def test_decode_rejects_unknown_png_filter(unknown_filter):
    # Synthetic corruption: the second of two scanlines has an invalid filter type.
    compressed = zlib.compress(bytes([4, 10, 20, unknown_filter, 30, 40]))
    header = encode_png(make_noise_image(2, 2)).partition(b"IDAT")[0][:-4]
    with pytest.raises(pixels.UndecodableImage, match="unreadable png file"):
        pixels.decode(
            header + struct.pack(">I", len(compressed)) + b"IDAT" + compressed
        )


def test_preprocessing_preserves_rows_for_null_duplicate_and_empty_files(spark):
    data = encode_png(make_noise_image(9, 7, 1), (4, 2, 3))
    expected_pixels = brute_force.prepared(make_noise_image(9, 7, 1)).tobytes()
    rows = [
        (None, data),
        ("/twice", data),
        ("/twice", data),
        ("/null", None),
        ("/empty", b""),
    ]
    files_df = spark.createDataFrame(rows, "file_path string, file_bytes binary")
    preprocessed_df = images.preprocess_files(files_df).select(
        "file_path", "pixels", "decode_error"
    )
    assert preprocessed_df.orderBy("file_path").collect() == [
        (None, expected_pixels, None),
        ("/empty", None, "the file is empty"),
        ("/null", None, "the file cannot be read"),
        ("/twice", expected_pixels, None),
        ("/twice", expected_pixels, None),
    ]
    assert images.preprocess_files(files_df.limit(0)).isEmpty()


def test_16_bit_png_keeps_high_byte():
    samples = (
        make_noise_image(9, 7, 1).astype(np.uint16) * 257
        - make_noise_image(9, 7, 1) // 2
    )
    np.testing.assert_array_equal(
        decode_png_samples(encode_png(samples, (4, 1, 3))), samples >> 8
    )


def test_decodes_palette_png():
    palette = make_noise_image(256, 3)
    indexes = make_noise_image(5, 6)
    np.testing.assert_array_equal(
        decode_png_samples(encode_png(indexes, (2,), palette=palette)), palette[indexes]
    )


def test_jpeg_and_interlaced_png_are_decoded_by_the_jvm(spark, frame, tmp_path):
    files = {
        f"/{image_format}-{channels}-{progressive}": java_encode(
            spark,
            make_noise_image(37, 50, channels),
            image_format,
            progressive=progressive,
        )
        for image_format in ("png", "jpeg")
        for channels in (1, 3)
        for progressive in (False, True)
    }
    expected = {
        path: brute_force.prepared(image).tobytes()
        for path, image in decode_with_spark(spark, files, tmp_path).items()
    }
    assert len(expected) == 8 and all(
        pixels.read_header(data)[1:] == (50, 37) for data in files.values()
    )
    truncated_files = {
        f"{path}-cut": data[: len(data) // 2] for path, data in files.items()
    }
    preprocessed_rows = images.preprocess_files(
        stored(frame, files | truncated_files)
    ).collect()
    assert {
        row.file_path: row.pixels for row in preprocessed_rows
    } == expected | dict.fromkeys(truncated_files)
    assert {row.file_path for row in preprocessed_rows if row.decode_error} == set(
        truncated_files
    )


@pytest.mark.parametrize(("image_format", "trailer_bytes"), [("png", 22), ("jpeg", 0)])
def test_decode_rejects_file_truncated_before_last_pixel(
    spark, image_format, trailer_bytes
):
    data = java_encode(spark, make_noise_image(16, 16), image_format)
    for length in range(len(data) - trailer_bytes):
        with pytest.raises(pixels.UndecodableImage):
            pixels.decode(data[:length])


@pytest.mark.parametrize("image_format", ["png", "jpeg"])
def test_corrupt_files_raise_only_undecodable_image(spark, image_format):
    # Synthetic corruption: overwrite each byte in turn with several values.
    data = java_encode(spark, make_noise_image(16, 16, 3), image_format)
    for offset in range(len(data)):
        for value in (0, 17, 255):
            with suppress(pixels.UndecodableImage):
                pixels.decode(data[:offset] + bytes([value]) + data[offset + 1 :])


def test_small_file_with_huge_declared_dimensions_is_reported_as_truncated(spark):
    png_bytes = encode_png(make_noise_image(2, 2))
    jpeg_bytes = java_encode(spark, make_noise_image(8, 8), "jpeg")
    dimensions_offset = jpeg_bytes.index(b"\xff\xc0") + 5
    for data in (
        png_bytes[:16] + struct.pack(">II", 60000, 60000) + png_bytes[24:],
        jpeg_bytes[:dimensions_offset]
        + struct.pack(">HH", 60000, 60000)
        + jpeg_bytes[dimensions_offset + 4 :],
    ):
        with pytest.raises(pixels.UndecodableImage, match="cut off"):
            pixels.decode(data)


def test_decode_error_names_valid_but_unsupported_format():
    data = encode_png(make_noise_image(1, 1).astype(np.uint16))
    with pytest.raises(pixels.UndecodableImage, match="interlaced 16-bit gray"):
        pixels.decode(data[:28] + b"\x01" + data[29:])


@pytest.mark.parametrize(
    "shape",
    [(224, 224, 1), (64, 100, 3), (331, 225, 3), (224, 10_001, 1), (10_001, 224, 1)],
)
def test_preprocesses_images_of_any_size(shape):
    image = pixels.decode(encode_png(make_noise_image(*shape), (2, 1)))
    assert image[:4] == (*shape, make_noise_image(*shape).sum())
    np.testing.assert_array_equal(
        image.prepared, brute_force.prepared(make_noise_image(*shape))
    )


@given(
    st.integers(1, 500),
    st.sampled_from([1, 223, 224, 500]),
    st.sampled_from([1, 3]),
    st.sampled_from([1, 7, 500]),
)
@settings(deadline=None, database=None)
def test_preprocessing_is_independent_of_band_size(height, width, channels, band_rows):
    samples = make_noise_image(height, width, channels)
    image = pixels.from_bands(
        np.split(samples, range(band_rows, height, band_rows)), height
    )
    assert image[:4] == (*samples.shape, samples.sum())
    assert image.prepared.tobytes() == brute_force.prepared(samples).tobytes()


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (1, 2, 1), (257, 1, 1), (258, 1, 1), (2400, 2400, 3)]
)
def test_sample_sum_of_white_image_does_not_overflow(shape):
    white = np.full(shape, 255, np.uint8)
    image = pixels.from_bands([white], len(white))
    assert image.sample_sum == 255 * white.size and (image.prepared == 255).all()


def test_channels_are_upcast_one_at_a_time_to_limit_peak_memory():
    samples = make_noise_image(300, 300, 3)
    tracemalloc.start()
    try:
        pixels.from_bands([samples], len(samples))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * pixels.IMAGE_SIZE**2


def test_preprocessing_yields_small_arrow_batches(frame, monkeypatch):
    gray_levels = {f"/{n}.png": n % 256 for n in range(500)}
    files_df = stored(
        frame,
        {
            path: encode_png(np.full((2, 2), level, np.uint8))
            for path, level in gray_levels.items()
        },
    )

    def map_and_drop_large_batches(
        df, func, schema, map_in_arrow=type(files_df).mapInArrow
    ):
        return map_in_arrow(
            df,
            lambda batches: (batch for batch in func(batches) if batch.nbytes < 2**21),
            schema,
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_and_drop_large_batches)
    max_values = (
        images.preprocess_files(files_df).select("file_path", "max_value").collect()
    )
    assert sorted(max_values) == sorted(
        (path, level / 255) for path, level in gray_levels.items()
    )
