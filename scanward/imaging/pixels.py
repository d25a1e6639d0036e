"""Decode and preprocess image bytes for scoring."""

import struct
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from scanward.imaging import jpeg, png

IMAGE_SIZE = 224
GRID_SIZE = 8
FEATURE_COUNT = GRID_SIZE * GRID_SIZE
SIGNATURES = (png.SIGNATURE, jpeg.SIGNATURE)

# Spark's image data source fails the whole task on a 1 GB image, which is this many pixels at four bytes each.
_SPARK_PIXEL_LIMIT = 250_000_000
_FORMATS = {"png": png, "jpeg": jpeg}
_DECODE_ERRORS = (ValueError, LookupError, struct.error, zlib.error)
_GRAY_WEIGHTS_PER_MILLE = (299, 587, 114)


class UndecodableImage(Exception):
    """Raised when an image cannot be fully decoded. The message gives the reason."""


class DecodedImage(NamedTuple):
    """Image metadata and preprocessed pixels. `prepared` is 8-bit grayscale, 224 x 224 (nearest-neighbor resize)."""

    height: int
    width: int
    channels: int
    sample_sum: int
    prepared: np.ndarray


def read_header(data: bytes | None) -> tuple[str, int | None, int | None]:
    """Return the detected format, width and height. The format is 'none' unless a header gives both dimensions."""
    for name, codec in _FORMATS.items():
        size = (
            codec.dimensions(data)
            if data and data.startswith(codec.SIGNATURE)
            else None
        )
        if size and max(size) < 2**31:
            return name, *size
    return "none", None, None


def decode(data: bytes | None) -> DecodedImage | None:
    """Decode a plain PNG of any size. Return None if the file must be decoded by Spark's image data source."""
    if data is None:
        raise UndecodableImage("the file cannot be read")
    image_format, width, height = read_header(data)
    if image_format == "none" and data.startswith(SIGNATURES):
        raise UndecodableImage("the picture's header is damaged or cut off")
    if image_format == "none":
        raise UndecodableImage(
            "not a PNG or JPEG picture" if data else "the file is empty"
        )
    if not width * height:
        raise UndecodableImage("the picture has no pixels")
    if image_format == "jpeg" and jpeg.is_truncated(data, width * height):
        raise UndecodableImage("the JPEG pixel data is cut off")
    try:
        if image_format == "png" and png.is_supported(data):
            return from_bands(png.iter_bands(data), height)
    except _DECODE_ERRORS as error:
        raise UndecodableImage(f"unreadable png file: {error}") from error
    if width * height >= _SPARK_PIXEL_LIMIT:
        raise UndecodableImage(
            f"{width} x {height} pixels are too many for this format; save the file as plain PNG"
        )
    return None


def from_bands(bands: Iterable[np.ndarray], height: int) -> DecodedImage:
    """Build a `DecodedImage` from bands of shape (rows, width, 1 or 3), keeping one band in memory at a time."""
    row_indices = np.arange(IMAGE_SIZE) * height // IMAGE_SIZE
    row_offset, sample_sum, resized_bands = 0, 0, []
    for band in bands:
        num_rows, width, channels = band.shape
        start, end = row_indices.searchsorted([row_offset, row_offset + num_rows])
        gray = _to_grayscale_rows(
            band.take(row_indices[start:end] - row_offset, axis=0)
        )
        resized_bands.append(np.ascontiguousarray(gray, np.uint8))
        sum_dtype = np.min_scalar_type(255 * num_rows * width)
        sample_sum += sum(
            int(band[:, :, channel].sum(dtype=sum_dtype)) for channel in range(channels)
        )
        row_offset += num_rows
    return DecodedImage(
        height, width, channels, sample_sum, np.concatenate(resized_bands)
    )


def _to_grayscale_rows(rows: np.ndarray) -> np.ndarray:
    """Resample each row to `IMAGE_SIZE` gray values. NumPy is several times faster per channel than on RGB pixels."""
    _, width, channels = rows.shape
    columns = (
        slice(None)
        if width == IMAGE_SIZE
        else np.arange(IMAGE_SIZE) * width // IMAGE_SIZE
    )
    if channels == 1:
        return rows[:, columns, 0]
    weighted = (
        rows[:, columns, channel] * np.uint32(weight)
        for channel, weight in enumerate(_GRAY_WEIGHTS_PER_MILLE)
    )
    return (sum(weighted) + 500) // 1000


def grid_features(image: np.ndarray) -> np.ndarray:
    """Return the mean brightness (0 to 1) of each of a preprocessed image's 64 grid cells, in row-major order."""
    cell_size = IMAGE_SIZE // GRID_SIZE
    band_sums = image.reshape(GRID_SIZE, cell_size, IMAGE_SIZE).sum(
        axis=1, dtype=np.uint32
    )
    return band_sums.reshape(FEATURE_COUNT, cell_size).sum(axis=1) / (
        cell_size * cell_size * 255
    )
