"""Document fingerprints from locally consistent parsing.

A text is split into phrases and each phrase is hashed. The hashes are then split and hashed recursively until one
root hash remains. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin, 1986) from a few
neighbouring symbols, so a passage is parsed the same way regardless of position, except for a few phrases at its
ends on each level (Mehlhorn, Sundar and Uhrig, 1997; Cormode and Muthukrishnan, 2007).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    inline,
    size,
    sort_array,
    split,
    substring_index,
)

from scanward.arguments import require_between
from scanward.llm.expressions import let
from scanward.llm.sequences import Sequences, decode_texts, map_texts, hash_pairs

SKETCH_SIZE = 64
# Phrases grow about threefold per level. Below this level they are syllable-sized and common to all texts.
MIN_SKETCH_LEVEL = 2

# Four rounds reduce 64-bit hashes to the labels 0..5, which limits a phrase to about ten symbols.
_COIN_TOSS_ROUNDS = 4
_HALF_HASH_BITS = np.uint64(32)


def fingerprint(text: Column | str) -> Column:
    """Return the text's root hash, a colon, and a bottom-k sketch of its `SKETCH_SIZE` smallest phrase hashes, in hex.

    Equal texts have equal fingerprints, null is treated as empty, and texts are never truncated.
    This is a per-row expression, so duplicate rows and other columns have no effect, and empty input stays empty.
    """
    return map_texts(text, _compute_fingerprints, "string")


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Equal texts score 1."""

    def estimate_jaccard(sketches: Column) -> Column:
        sample = F.slice(
            sort_array(array_union(sketches[0], sketches[1])), 1, SKETCH_SIZE
        )
        common = array_intersect(sketches[0], sketches[1])
        return let(
            sample,
            lambda bottom_k: size(array_intersect(bottom_k, common)) / size(bottom_k),
        )

    return let(
        array(*[split(substring_index(side, ":", -1), ",") for side in (left, right)]),
        estimate_jaccard,
    )


def phrase_signatures(docs: DataFrame, level: int = 4) -> DataFrame:
    """Return (doc_id, start, end, signature) for each phrase at `level`. Group by signature to find shared passages.

    Offsets are in code points, and the end is exclusive. The phrases cover the text without overlap. A text reduced to
    one phrase at a lower level yields that phrase, an empty or null text yields none, and rows are not deduplicated.
    """
    require_between("level", level, 1)

    def extract_phrases(texts: list[bytes]) -> pa.Array:
        characters = Sequences.of_characters(decode_texts(texts))
        selected = [(np.empty(0, int), np.empty(0, np.uint64))]
        for current_level, (hashes, starts) in zip(
            range(1, level + 1), _iter_phrase_levels(characters)
        ):
            is_selected = (hashes.lengths()[hashes.owners()] == 1) | (
                current_level == level
            )
            selected.append((starts[is_selected], hashes.symbols[is_selected]))
        starts, hashes = map(np.concatenate, zip(*selected))
        order = np.argsort(starts)
        starts, text_offsets = (
            starts[order],
            characters.bounds[characters.owners()[starts[order]]],
        )
        ends = starts + np.diff(starts, append=len(characters.symbols))
        fields = [
            starts - text_offsets,
            ends - text_offsets,
            hashes[order].view(np.int64),
        ]
        phrases = pa.StructArray.from_arrays(fields, ["start", "end", "signature"])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, characters.bounds), phrases
        )

    phrases = map_texts(
        "text",
        extract_phrases,
        "array<struct<start:bigint,end:bigint,signature:bigint>>",
    )
    return docs.select("doc_id", inline(phrases))


def _iter_phrase_levels(
    characters: Sequences,
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Yield each level's phrase hashes and their character offsets. A text is dropped once reduced to its root."""
    hashes = characters
    offsets = np.arange(len(characters.symbols))
    while len(hashes.symbols):
        # Coin tossing requires adjacent symbols to differ, so first collapse each run of equal symbols into one.
        run_starts = np.flatnonzero(~hashes.repeats_previous())
        runs = hashes.take(run_starts)
        runs = Sequences(
            hash_pairs(runs.symbols, np.diff(run_starts, append=len(hashes.symbols))),
            runs.bounds,
        )
        phrase_starts = _phrase_starts(runs)
        hashes = runs.grouped(phrase_starts)
        offsets = offsets[run_starts[phrase_starts]]
        yield hashes, offsets
        lengths = hashes.lengths()
        if (lengths == 1).any():
            unfinished = np.flatnonzero(np.repeat(lengths > 1, lengths))
            hashes = hashes.take(unfinished)
            offsets = offsets[unfinished]


def _phrase_starts(runs: Sequences) -> np.ndarray:
    """Return the text starts and local label maxima, skipping maxima that would leave a single symbol at either end."""
    is_first = runs.is_first()
    text_starts = np.flatnonzero(is_first)
    labels = runs.symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, text_starts)
    is_start = is_first.copy()
    is_start[1:-1] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~is_first[:-2]
        & ~is_first[2:]
    )
    return np.flatnonzero(is_start)


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the left neighbour. Neighbours stay distinct."""
    diff_bits = labels.copy()
    diff_bits[1:] ^= labels[:-1]
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    text_ids = np.arange(len(texts) + 1, dtype=np.uint64)
    roots = np.zeros(len(texts), np.uint64)
    # Pack the text id above the upper 32 bits of each hash so that a single sort handles all texts.
    keys = []
    for level, (hashes, _) in enumerate(
        _iter_phrase_levels(Sequences.of_characters(decode_texts(texts))), 1
    ):
        is_finished = hashes.lengths() == 1
        roots[is_finished] = hashes.symbols[hashes.bounds[:-1][is_finished]]
        if level >= MIN_SKETCH_LEVEL:
            keys.append(
                hashes.owners().astype(np.uint64) << _HALF_HASH_BITS
                | hashes.symbols >> _HALF_HASH_BITS
            )
    keys = np.sort(
        np.concatenate(
            [*keys, text_ids[:-1] << _HALF_HASH_BITS | roots >> _HALF_HASH_BITS]
        )
    )
    sorted_hashes = Sequences(
        keys.astype(">u4"), np.searchsorted(keys, text_ids << _HALF_HASH_BITS)
    )
    sketches = sorted_hashes.take(
        np.flatnonzero(~sorted_hashes.repeats_previous())
    ).split()
    return pa.array(
        [
            f"{root:016x}:{sketch[:SKETCH_SIZE].tobytes().hex(',', 4)}"
            for root, sketch in zip(roots.tolist(), sketches)
        ],
        pa.string(),
    )
