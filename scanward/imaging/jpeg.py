"""Inspect JPEG markers without decoding the image."""

import re
import struct
from collections.abc import Iterator

SIGNATURE = b"\xff\xd8"

_EOI_MARKER = b"\xff\xd9"
SOS_MARKER = 0xDA
SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_SEGMENT_PATTERN = re.compile(rb"\xff+([^\x00\xff])(..)", re.DOTALL)
# Even a blank 8 x 8 pixel block takes at least one bit to encode.
_MAX_PIXELS_PER_BYTE = 512


def dimensions(data: bytes) -> tuple[int, int] | None:
    for marker, body, _ in _iter_segments(data):
        if marker in SOF_MARKERS and len(body) >= 5:
            return struct.unpack_from(">HH", body, 1)[::-1]
    return None


def is_truncated(data: bytes, pixel_count: int) -> bool:
    """Detect a truncated file before decoding, because decoders silently fill in the missing pixels."""
    has_eoi = any(
        marker == SOS_MARKER and data.find(_EOI_MARKER, end) >= 0
        for marker, _, end in _iter_segments(data)
    )
    return not has_eoi or pixel_count > _MAX_PIXELS_PER_BYTE * len(data)


def _iter_segments(data: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Yield (marker, body, end offset) for each segment, up to and including the first start-of-scan (SOS)."""
    pos, marker = len(SIGNATURE), None
    while marker != SOS_MARKER and (match := _SEGMENT_PATTERN.match(data, pos)):
        marker = match[1][0]
        pos = match.start(2) + int.from_bytes(match[2])
        yield marker, data[match.end() : pos], pos
