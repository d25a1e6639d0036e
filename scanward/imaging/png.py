"""PNG pixel decoder."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
HEADER_BYTES = 24
# Images are decompressed in bands of at most BAND_ROWS rows and roughly BAND_BYTES bytes.
BAND_ROWS = 2048
BAND_BYTES = 16 * 1024 * 1024

# Samples per pixel for each color type: grayscale, RGB, palette, grayscale with alpha, RGBA.
_CHANNELS_BY_COLOR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE_COLOR_TYPE = 3
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
# A Python loop unfilters at least this many bytes in the time NumPy takes for even the shortest diagonal.
_BYTES_PER_DIAGONAL = 24
_predictor_table_cache: list[np.ndarray] = []


def dimensions(data: bytes) -> tuple[int, int] | None:
    if len(data) >= HEADER_BYTES and data[12:16] == b"IHDR":
        return struct.unpack_from(">II", data, 16)
    return None


def is_supported(data: bytes) -> bool:
    """Return whether `iter_bands` can decode the file: non-interlaced, with 8-bit or 16-bit samples."""
    bit_depth, color_type, _, _, interlaced = struct.unpack_from(
        ">BBBBB", data, HEADER_BYTES
    )
    if (
        interlaced == 1
        and bit_depth == 16
        and _CHANNELS_BY_COLOR_TYPE[color_type] < 3
        and b"IEND" in _read_chunks(data)
    ):
        raise ValueError(
            "no decoder at hand reads interlaced 16-bit gray PNG; save the file without interlacing"
        )
    return not interlaced and bit_depth in (8, 16)


def iter_bands(data: bytes) -> Iterator[np.ndarray]:
    """Yield bands of 8-bit samples with shape (rows, width, 1 or 3), top to bottom. Alpha is dropped."""
    width, height, bit_depth, color_type = struct.unpack_from(">IIBB", data, 16)
    chunks = _read_chunks(data)
    pixel_bytes = _CHANNELS_BY_COLOR_TYPE[color_type] * bit_depth // 8
    scanline_bytes = 1 + width * pixel_bytes
    band_rows = min(BAND_BYTES // scanline_bytes + 1, BAND_ROWS)
    decompressor = zlib.decompressobj()
    compressed = chunks.get(b"IDAT", b"")
    prev_scanline = b""
    for start_row in range(0, height, band_rows):
        row_count = min(band_rows, height - start_row)
        raw = decompressor.decompress(compressed, row_count * scanline_bytes)
        compressed = decompressor.unconsumed_tail
        if len(raw) < row_count * scanline_bytes:
            raise ValueError("the PNG pixel data is cut off")
        scanlines = np.frombuffer(prev_scanline + raw, np.uint8).reshape(
            -1, scanline_bytes
        )
        filters = scanlines[:, 0]
        rows = scanlines[:, 1:].reshape(-1, width, pixel_bytes)
        rows = _unfilter_rows(rows, filters)[-row_count:]
        # The next band's filters depend on this band's last row, so prepend it as an unfiltered scanline.
        prev_scanline = bytes([_NONE]) + rows[-1].tobytes()
        samples = rows[:, :, :: bit_depth // 8]
        if color_type == _PALETTE_COLOR_TYPE:
            yield np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                samples[:, :, 0]
            ]
        else:
            yield samples[:, :, : 3 if _CHANNELS_BY_COLOR_TYPE[color_type] >= 3 else 1]


def _read_chunks(data: bytes) -> dict[bytes, bytearray]:
    """Return the concatenated chunk data for each chunk type."""
    chunks: dict[bytes, bytearray] = {}
    offset = len(SIGNATURE)
    while offset + 8 <= len(data) and b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks.setdefault(chunk_type, bytearray()).extend(
            data[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    return chunks


def _unfilter_rows(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter rows using the fastest method for their mix of filter types."""
    if filters.max() <= _UP:
        return _unfilter_by_cumsum(rows, filters)
    height, width, pixel_bytes = rows.shape
    sequential_bytes = np.count_nonzero(filters > _UP) * width * pixel_bytes
    if filters.max() <= _PAETH and sequential_bytes <= _BYTES_PER_DIAGONAL * (
        height + width
    ):
        return _undo_by_rows(rows, filters)
    return _undo_by_diagonals(rows, filters)


def _unfilter_by_cumsum(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter with cumulative sums modulo 256: along the row for Sub, down consecutive rows for Up."""
    prefix_sums = np.zeros((len(rows) + 1, *rows.shape[1:]), np.uint8)
    prefix_sums[1:] = rows
    filter_types = filters.tobytes()
    if _SUB in filter_types:
        prefix_sums[1:][filters == _SUB] = rows[filters == _SUB].cumsum(
            axis=1, dtype=np.uint8
        )
    if _UP not in filter_types:
        return prefix_sums[1:]
    # A Hillis-Steele scan (adding whole rows at doubling offsets) is several times faster than column-wise `cumsum`.
    scratch = np.empty_like(prefix_sums)
    for level in range(len(rows).bit_length()):
        offset = 2**level
        scratch[:offset] = prefix_sums[:offset]
        np.add(prefix_sums[offset:], prefix_sums[:-offset], out=scratch[offset:])
        prefix_sums, scratch = scratch, prefix_sums
    run_start = np.maximum.accumulate(np.where(filters == _UP, 0, np.arange(len(rows))))
    return np.subtract(
        prefix_sums[1:], prefix_sums.take(run_start, axis=0), out=scratch[1:]
    )


def _undo_by_rows(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter row by row, top to bottom. Only Average and Paeth rows are processed byte by byte."""
    pixels = rows.copy()
    prev_row = np.zeros_like(rows[0])
    pixels[filters == _SUB] = rows[filters == _SUB].cumsum(axis=1, dtype=np.uint8)
    for row, filter_type in zip(pixels, filters.tolist()):
        if filter_type == _UP:
            row += prev_row
        elif filter_type > _UP:
            unfilter = _unfilter_average if filter_type == _AVERAGE else _unfilter_paeth
            for channel, channel_above in zip(row.T, prev_row.T):
                channel[:] = bytearray(
                    unfilter(channel.tobytes(), channel_above.tobytes())
                )
        prev_row = row
    return pixels


def _unfilter_average(changes: bytes, above: bytes) -> Iterator[int]:
    left = 0
    for residual, up in zip(changes, above):
        left = (residual + (left + up) // 2) % 256
        yield left


def _unfilter_paeth(changes: bytes, above: bytes) -> Iterator[int]:
    """Reverse the Paeth filter, which predicts the neighbor nearest left + up - upper_left (ties: left, then up)."""
    left = upper_left = 0
    for residual, up in zip(changes, above):
        predictor = left
        if up != upper_left:
            dist_left = abs(up - upper_left)
            dist_up = abs(left - upper_left)
            dist_upper_left = abs(left + up - 2 * upper_left)
            if dist_left > dist_up or dist_left > dist_upper_left:
                predictor = up if dist_up <= dist_upper_left else upper_left
        left = (residual + predictor) % 256
        upper_left = up
        yield left


def _undo_by_diagonals(rows: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Unfilter one anti-diagonal at a time, since Average and Paeth depend on the pixels to the left and above."""
    height, width, pixel_bytes = rows.shape
    diagonals = np.zeros((height + width + 1, (height + 1) * pixel_bytes), np.uint8)
    stride = diagonals.shape[1]
    pixels = np.lib.stride_tricks.as_strided(
        diagonals[2:, pixel_bytes:], rows.shape, (stride + pixel_bytes, stride, 1)
    )
    pixels[:] = rows
    # Re-encode unfiltered rows as Sub so that the lookup table covers every filter type in use.
    pixels[filters == _NONE, 1:] -= rows[filters == _NONE, :-1]
    table_offsets = np.repeat(
        (np.maximum(filters, _SUB).astype(np.intp) - _SUB) * 512 * 512
        + 256 * 512
        + 256,
        pixel_bytes,
    )

    predictors = _get_predictor_table()
    predictors.take(table_offsets)  # Fail fast if a row has an invalid filter type.
    # Process only the part of each diagonal that is within the image bounds.
    diagonal_numbers = np.arange(1, height + width)
    starts = np.maximum(diagonal_numbers - width, 0) * pixel_bytes
    ends = np.minimum(diagonal_numbers, height) * pixel_bytes
    table_width = np.array(512)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        upper_left = diagonals[i, start:end]
        current = diagonals[i + 2, start + pixel_bytes : end + pixel_bytes]
        base = upper_left.astype(np.intp)
        prev = diagonals[i + 1, start : end + pixel_bytes].astype(np.intp)
        current += upper_left + predictors.take(
            (prev[pixel_bytes:] - base) * table_width
            + (prev[:-pixel_bytes] - base)
            + table_offsets[start:end]
        )
    return pixels.copy()


def _get_predictor_table() -> np.ndarray:
    """Return the Sub, Up, Average and Paeth predictors by left and upper pixel, relative to upper-left, modulo 256."""
    if not _predictor_table_cache:
        left, up = np.mgrid[-256:256, -256:256].astype(np.int16)
        paeth = np.where(abs(left) <= abs(left + up), up, 0)
        paeth = np.where(abs(up) <= np.minimum(abs(left), abs(left + up)), left, paeth)
        _predictor_table_cache.append(
            np.stack([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()
        )
    return _predictor_table_cache[0]
