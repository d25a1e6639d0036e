"""Vectorized line shingling with NumPy, which takes far less CPU time than Spark's interpreted array lambdas."""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from scanward.llm.sequences import map_texts, mix64

_CHUNK_BYTES = 8


def shingle_set(
    line: Column, width: int, prefix_length_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return a line's distinct shingles as (id, size, tokens). A line without words has size 0.

    `id` is a hash of the full set, and `tokens` holds its `prefix_length_fn(size)` lowest hashes in ascending order.
    """

    def shingle_batch(lines: list[bytes]) -> pa.Array:
        tokens, line_offsets = _deduplicate_tokens(
            *_hash_shingles(*_words(lines), width)
        )
        sizes = np.diff(line_offsets)
        ids = np.diff(
            np.append(np.uint64(0), np.cumsum(tokens.view(np.uint64)))[line_offsets]
        ).view(np.int64)
        prefix_lengths = np.minimum(prefix_length_fn(sizes), sizes)
        offsets = _counts_to_offsets(prefix_lengths)
        prefix_tokens = tokens[
            np.arange(offsets[-1])
            + np.repeat((line_offsets - offsets)[:-1], prefix_lengths)
        ]
        prefixes = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), prefix_tokens
        )
        return pa.StructArray.from_arrays(
            [ids, sizes, prefixes], ["id", "size", "tokens"]
        )

    return map_texts(
        line, shingle_batch, "struct<id:bigint,size:bigint,tokens:array<bigint>>"
    )


def _words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks. Return the hashes and each line's offset into them."""
    buffer = b" ".join([b"", *lines, b" " * _CHUNK_BYTES])
    data = np.frombuffer(buffer, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1

    chunk_counts = (ends - starts - 1) // _CHUNK_BYTES + 1
    chunk_offsets = _counts_to_offsets(chunk_counts)
    byte_offsets = np.repeat(starts - _CHUNK_BYTES * chunk_offsets[:-1], chunk_counts)
    byte_offsets += _CHUNK_BYTES * np.arange(len(byte_offsets))
    bytes_left = (np.repeat(ends, chunk_counts) - byte_offsets).view(np.uint64)
    chunks = np.ndarray(len(buffer) - _CHUNK_BYTES, "<u8", buffer, strides=(1,))[
        byte_offsets
    ]
    # Shift out any bytes read past the end of the word.
    chunks <<= 8 * (_CHUNK_BYTES - np.minimum(bytes_left, _CHUNK_BYTES))
    hashes = np.add.reduceat(mix64(chunks ^ mix64(bytes_left)), chunk_offsets[:-1])
    return hashes, np.searchsorted(
        starts, np.cumsum([1, *(len(line) + 1 for line in lines)])
    )


def _hash_shingles(
    word_hashes: np.ndarray, line_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `width`-word shingles and their line offsets. A shorter line is hashed whole."""
    counts = np.diff(line_offsets)
    words_left = np.repeat(line_offsets[1:], counts) - np.arange(len(word_hashes))
    shingles = word_hashes.copy()
    for shift in range(1, width):
        shingles[:-shift] ^= (word_hashes[shift:] << shift) * (
            words_left[:-shift] > shift
        )
    is_complete = words_left >= np.repeat(np.minimum(counts, width), counts)
    return mix64(shingles[is_complete]).view(np.int64), _counts_to_offsets(
        np.maximum(counts - width + 1, counts > 0)
    )


def _deduplicate_tokens(
    tokens: np.ndarray, line_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in itertools.pairwise(line_offsets.tolist()):
        tokens[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(tokens[1:] == tokens[:-1]) + 1, line_offsets
    )
    return np.delete(tokens, duplicate_indices), line_offsets - np.searchsorted(
        duplicate_indices, line_offsets
    )


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))
