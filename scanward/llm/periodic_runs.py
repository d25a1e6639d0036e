"""Detect and collapse periodic repetitions in text using a dictionary of basic factors.

A *run* is a maximal word sequence with smallest period `q` (words `q` apart are identical). A *basic factor* is a
contiguous word sequence whose length is a power of two. Equal factors get equal ids, derived from the ids of their two
halves, so no hashing is involved and the result is exact. See Karp, Miller and Rosenberg, "Rapid Identification of
Repeated Patterns in Strings, Trees and Arrays" (1972).

Occurrences of a factor within a window of twice its length form an arithmetic progression, whose step is the smallest
period of the span they cover. A run of three periods contains such a progression at the smallest power of two greater
than or equal to its period. Every run is detected at that length, and longer factors would only yield duplicates.

Words are split on ASCII whitespace and are case-sensitive. Documents are processed independently, so there is no
shuffle. A text of n words needs at most log n sorts and O(n) memory.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from scanward.arguments import require_between
from scanward.llm.sequences import map_texts
from scanward.llm.staging import unique_column_name

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:binary>"


def find_runs(
    docs: DataFrame, *, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the periodic `runs` found in `text` and the `collapsed` text to each row of `docs`.

    `runs` lists (start, length, period) for runs of at least `min_words` words and `min_repeats` periods, sorted by
    start and then period. Values are in words, and starts are 0-based. Runs may overlap or be nested. `collapsed` omits
    every word after a run's first period, along with its preceding whitespace; the rest of the text is unchanged.

    Texts are never truncated. Null and empty texts have no runs and are returned unchanged. Only `text` is read, so
    rows with null or duplicate ids are processed independently. Empty input returns an empty result. Other columns pass
    through, but existing `runs` and `collapsed` columns are overwritten.
    """
    require_between("min_words", min_words, 1)
    require_between("min_repeats", min_repeats, MIN_REPEATS)
    temp_col = unique_column_name(docs, "found")
    search = functools.partial(_search, min_words=min_words, min_repeats=min_repeats)
    result = col(temp_col)
    collapsed = col(temp_col)["collapsed"].cast("string")
    with_result = docs.withColumn(temp_col, map_texts("text", search, _RESULT_SCHEMA))
    return with_result.withColumns(
        {"runs": result["runs"], "collapsed": coalesce(collapsed, "text")}
    ).drop(temp_col)


def _search(texts: list[bytes], min_words: int, min_repeats: int) -> pa.Array:
    """Return each text's runs and collapsed form (null if it has no runs), vectorized across the batch."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T + 1
    )
    word_offsets = np.searchsorted(word_starts, text_starts)

    # The same word gets a different id in each text, so runs cannot cross text boundaries.
    text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    runs = _find_cubic_runs(
        _encode_word_ids(data[in_word], word_ends - word_starts)
        + text_ids * len(text_ids)
    )
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    starts, lengths, periods = runs.T

    run_offsets = np.searchsorted(starts, word_offsets)
    byte_ranges = np.column_stack(
        [word_ends[starts + periods - 1], word_ends[starts + lengths - 1]]
    )
    collapsed = [
        (
            _remove_byte_ranges(text, byte_ranges[start:end] - offset)
            if start < end
            else None
        )
        for text, offset, start, end in zip(
            texts, text_starts, run_offsets, run_offsets[1:]
        )
    ]
    run_structs = pa.StructArray.from_arrays(
        [starts - word_offsets[text_ids[starts]], lengths, periods], _RUN_FIELDS
    )
    runs_by_text = pa.ListArray.from_arrays(
        pa.array(run_offsets, pa.int32()), run_structs
    )
    return pa.StructArray.from_arrays(
        [runs_by_text, pa.array(collapsed, pa.binary())], ["runs", "collapsed"]
    )


def _encode_word_ids(word_bytes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Dictionary-encode words, given as concatenated bytes and lengths, into one integer id per distinct word."""
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(lengths))),
        pa.py_buffer(word_bytes),
    ]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_cubic_runs(symbols: np.ndarray) -> np.ndarray:
    """Return (start, length, period) rows for all runs of at least three periods. May include shorter runs."""
    runs = [np.empty((0, 3), np.int64)]
    for width, distances in _next_occurrence_distances(symbols):
        # Smaller distances were already covered by shorter factors.
        candidate_periods = np.where(
            (distances <= width) & (2 * distances > width), distances, 0
        )
        # Consecutive positions have the same distance exactly as long as the period holds, giving the run's extent.
        boundaries = np.flatnonzero(np.diff(candidate_periods, prepend=0, append=0))
        starts = boundaries[:-1]
        periods = candidate_periods[boundaries[:-1]]
        runs.append(
            np.column_stack(
                [starts, np.diff(boundaries) - 1 + periods + width, periods]
            )[periods > 0]
        )
    return np.concatenate(runs)


def _next_occurrence_distances(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each power-of-two width with the distance from each position's factor to its next occurrence (0 if none).

    Unique factors are pruned from the dictionary, since no longer factor containing them can repeat.
    """
    width = 1
    positions = np.arange(len(symbols))
    factor_keys = symbols
    while len(positions):
        order = np.argsort(factor_keys, kind="stable")
        positions = positions[order]
        factor_keys = factor_keys[order]
        matches_next = factor_keys[1:] == factor_keys[:-1]
        distances = np.zeros(len(symbols), np.int64)
        distances[positions[:-1][matches_next]] = np.diff(positions)[matches_next]
        yield width, distances

        factor_ids = np.zeros(len(symbols), np.int64)
        is_repeated = np.append(matches_next, False) | np.append(False, matches_next)
        factor_ids[positions[is_repeated]] = np.cumsum(np.append(True, ~matches_next))[
            is_repeated
        ]
        positions = np.flatnonzero((factor_ids[:-width] > 0) & (factor_ids[width:] > 0))
        factor_keys = (
            factor_ids[positions] * (len(symbols) + 1) + factor_ids[positions + width]
        )
        width *= 2


def _remove_byte_ranges(text: bytes, byte_ranges: np.ndarray) -> bytes:
    """Remove `byte_ranges` from `text`. The ranges may overlap."""
    chunks, cursor = [], 0
    for start, end in sorted(byte_ranges.tolist()):
        chunks.append(text[cursor:start])
        cursor = max(cursor, end)
    return b"".join([*chunks, text[cursor:]])
