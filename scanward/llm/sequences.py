"""Hashing of characters, words and n-grams for many texts at once, inside a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Texts are hashed in portions of this size, so that the working arrays stay in the processor's cache.
CHUNK_BYTES = 128 * 1024

# The constants of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit numbers in which every bit affects all others."""
    values = values + _SPLITMIX_INCREMENT
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_pairs(symbols: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A hash of each symbol together with a small number, such as its place or its count."""
    return mix64(symbols + numbers.astype(np.uint64) * _SPLITMIX_INCREMENT)


@dataclass(frozen=True)
class Sequences:
    """Sequences of 64-bit symbols laid end to end: number `i` is `symbols[bounds[i]:bounds[i + 1]]`."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_characters(cls, texts: list[str]) -> "Sequences":
        points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(points.astype(np.uint64), np.cumsum([0, *map(len, texts)]))

    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """For each symbol, the number of its sequence."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def is_first(self) -> np.ndarray:
        marks = np.zeros(len(self.symbols) + 1, bool)
        marks[self.bounds] = True
        return marks[:-1]

    def repeats_previous(self) -> np.ndarray:
        repeats = ~self.is_first()
        repeats[1:] &= self.symbols[1:] == self.symbols[:-1]
        return repeats

    def split(self) -> list[np.ndarray]:
        return [
            self.symbols[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]

    def take(self, places: np.ndarray) -> "Sequences":
        """Only the symbols at these ascending places."""
        return Sequences(self.symbols[places], np.searchsorted(places, self.bounds))

    def grouped(self, starts: np.ndarray) -> "Sequences":
        """One hash for each stretch from a start to the next. Every sequence's first place must be a start."""
        count = len(self.symbols)
        places = np.arange(count) - np.repeat(starts, np.diff(starts, append=count))
        return Sequences(
            np.add.reduceat(hash_pairs(self.symbols, places), starts),
            np.searchsorted(starts, self.bounds),
        )

    def grams(self, width: int, wanted: np.ndarray | None = None) -> "Sequences":
        """A hash of every `width` consecutive symbols of a sequence, or of those that start at a `wanted` place."""
        fits = np.ones(len(self.symbols), bool) if wanted is None else wanted.copy()
        hashes = self.symbols + np.uint64(width)
        for offset in range(1, width):
            hashes *= _SPLITMIX_INCREMENT
            hashes[:-offset] += self.symbols[offset:]
            fits[(self.bounds[1:] - offset)[self.lengths() >= offset]] = False
        kept = Sequences(hashes, self.bounds).take(np.flatnonzero(fits))
        return Sequences(mix64(kept.symbols), kept.bounds)

    def buckets(self, bits: int) -> "Sequences":
        """Hashed symbols as indexes into a table of 2**bits entries."""
        return Sequences(
            (self.symbols >> np.uint64(64 - bits)).view(np.int64), self.bounds
        )

    def totals(self, table: np.ndarray) -> np.ndarray:
        """For each sequence of indexes, the sum of its entries in `table`."""
        filled = self.lengths() > 0
        totals = np.zeros(len(filled))
        totals[filled] = np.add.reduceat(
            table[self.symbols], self.bounds[:-1][filled], dtype=np.float64
        )
        return totals


def chunk_texts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive whole texts of about `PORTION_BYTES` together; at least one portion, even of nothing."""
    start = size = 0
    for end, text in enumerate(texts):
        if size >= CHUNK_BYTES:
            yield texts[start:end]
            start, size = end, 0
        size += len(text) + 1
    yield texts[start:]


def decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def map_texts(
    text: Column | str, compute: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `compute` to a text column, a portion of UTF-8 texts at a time. Null counts as the empty text."""

    @arrow_udf(result_type)
    def over_portions(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(portion) for portion in chunk_texts(batch.to_pylist())]
        )

    return over_portions(coalesce(text, lit("")).cast("binary"))
