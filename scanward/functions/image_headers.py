"""Parse image format and dimensions with column expressions, so uploads are validated without a Python worker."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from scanward.imaging import jpeg, png

_MARKER = 0xFF00
_FILL = 0xFFFF
# Nearly every JPEG declares its dimensions within this many bytes. Otherwise, the whole file is scanned.
_TYPICAL_HEADER_BYTES = 64 * 1024
# F.aggregate cannot exit early, so segments are skipped in batches that grow 4x, each run only if needed.
_RUN_LENGTHS = [4**power for power in range(1, 15)]


def parse_image_header(data: Column) -> Column:
    """Return a struct of `image_format` ('png', 'jpeg' or 'none'), `width` and `height`, based only on file content."""
    jpeg_header = coalesce(
        _parse_jpeg_header(substring(data, 1, _TYPICAL_HEADER_BYTES)),
        _parse_jpeg_header(data),
    )
    return coalesce(
        when(
            substring(data, 1, len(png.SIGNATURE)) == lit(png.SIGNATURE),
            _parse_png_header(data),
        ),
        when(
            substring(data, 1, len(jpeg.SIGNATURE)) == lit(jpeg.SIGNATURE), jpeg_header
        ),
        _header_struct("none", lit(None), lit(None)),
    )


def _parse_png_header(data: Column) -> Column:
    width = _read_uint_be(data, 17, 4)
    height = _read_uint_be(data, 21, 4)
    has_full_header = (octet_length(data) >= png.HEADER_BYTES) & (
        substring(data, 13, 4) == lit(b"IHDR")
    )
    return when(
        has_full_header & (greatest(width, height) < 2**31),
        _header_struct("png", width, height),
    )


def _parse_jpeg_header(data: Column) -> Column:
    """Parse the first start-of-frame (SOF) segment, if it precedes the first scan and any corrupt data."""

    def parse_sof(buf: Column, pos: Column) -> Column:
        header = _header_struct(
            "jpeg", _read_uint_be(buf, pos + 7, 2), _read_uint_be(buf, pos + 5, 2)
        )
        return when(_is_frame(buf, pos) & (pos + 8 <= octet_length(buf)), header)

    def find_header(buf: Column) -> Column:
        def advance(start: Column, steps: Column) -> Column:
            end = aggregate(
                sequence(lit(1), steps),
                start,
                lambda pos, _: pos + _bytes_to_skip(buf, pos),
            )
            return when(_bytes_to_skip(buf, start) > 0, end).otherwise(start)

        return aggregate(
            lit(_RUN_LENGTHS),
            lit(len(jpeg.SIGNATURE) + 1),
            advance,
            lambda pos: parse_sof(buf, pos),
        )

    # Bind the bytes to a lambda variable so they are copied out of the row once rather than at every step.
    return transform(array(data), find_header)[0]


def _bytes_to_skip(data: Column, pos: Column) -> Column:
    """Return the length of the segment or fill byte at `pos`, or 0 if the search should stop there."""
    marker = _read_uint_be(data, pos, 2)
    is_skippable = (
        (marker > _MARKER)
        & (marker != _MARKER + jpeg.SOS_MARKER)
        & ~_is_frame(data, pos)
    )
    segment_bytes = 2 + _read_uint_be(data, pos + 2, 2).cast("int")
    return coalesce(when(marker == _FILL, 1).when(is_skippable, segment_bytes), lit(0))


def _is_frame(data: Column, pos: Column) -> Column:
    return (_read_uint_be(data, pos, 2) - _MARKER).isin(*jpeg.SOF_MARKERS) & (
        _read_uint_be(data, pos + 2, 2) >= 7
    )


def _read_uint_be(data: Column, pos: Column | int, length: int) -> Column:
    """Read an unsigned big-endian integer at a 1-based position. Return null past the end of the data."""
    return conv(F.hex(substring(data, pos, length)), 16, 10).cast("long")


def _header_struct(image_format: str, width: Column, height: Column) -> Column:
    size = width.cast("int").alias("width"), height.cast("int").alias("height")
    return struct(lit(image_format).alias("image_format"), *size)
