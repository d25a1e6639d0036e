"""A trie over the letter frequency vectors of words, for batched search within a task.

Letters are bucketed by code point into `NUM_LETTER_GROUPS` groups. Level `k` of the trie branches on a word's letter
count in group `k`, so words in the same leaf share a frequency vector. A single edit removes at most one letter and
adds at most one, so a search has an edit budget of one count decrement and one count increment.

Each path is packed into an integer key with three bits per level, storing counts modulo eight. Sorting the keys
gives depth-first order: each node covers a contiguous key range, and any range can be searched independently.
"""

from collections.abc import Callable, Iterator

import numpy as np

from scanward.llm.sequences import Sequences

NUM_LETTER_GROUPS = 21

_BITS_PER_LEVEL = 3
_BRANCHING_FACTOR = 2**_BITS_PER_LEVEL

# Takes a depth, word indices and each word's current node, and returns a mask of the searches to continue.
_Visitor = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def frequency_vectors(words: list[str]) -> np.ndarray:
    """Return a matrix of letter counts with one row per letter group and one column per word."""
    letters = Sequences.of_characters(words)
    flat_indices = (
        letters.symbols.astype(np.int64) % NUM_LETTER_GROUPS * len(words)
        + letters.owners()
    )
    return np.bincount(flat_indices, minlength=NUM_LETTER_GROUPS * len(words)).reshape(
        NUM_LETTER_GROUPS, len(words)
    )


def encode_leaf_keys(vectors: np.ndarray) -> np.ndarray:
    return (
        (vectors % _BRANCHING_FACTOR)
        << _bits_below(np.arange(1, NUM_LETTER_GROUPS + 1))[:, None]
    ).sum(axis=0)


def shards_to_visit(vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return distinct (word index, shard) rows for the shards that each word's search can reach.

    Shard `n + 1` starts at `bounds[n]`. The search stops descending once a node's key range fits in a single shard.
    """
    encoded_pairs = [np.empty(0, np.int64)]

    def route_to_shards(
        depth: int, word_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        min_keys = nodes << _bits_below(depth)
        first, last = (
            np.searchsorted(bounds, key, "right")
            for key in (min_keys, min_keys | 2 ** _bits_below(depth) - 1)
        )
        encoded_pairs.append((word_ids * (len(bounds) + 1) + first)[first == last])
        return first < last

    for _ in _depth_first_search(vectors, route_to_shards):
        raise AssertionError("a leaf lies in one shard")
    return np.column_stack(
        np.divmod(np.unique(np.concatenate(encoded_pairs)), len(bounds) + 1)
    )


class LetterTrie:
    """A trie built from leaf keys given in ascending order."""

    def __init__(self, leaf_keys: np.ndarray):
        self._nodes = [
            np.unique(leaf_keys >> _bits_below(depth))
            for depth in range(NUM_LETTER_GROUPS + 1)
        ]

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of word indices (columns of `vectors`) and leaf keys for each path within the edit budget."""
        return _depth_first_search(vectors, self._exists)

    def _exists(
        self, depth: int, word_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        level_nodes = self._nodes[depth]
        return (
            level_nodes.take(np.searchsorted(level_nodes, nodes), mode="clip") == nodes
        )


def _depth_first_search(
    vectors: np.ndarray, visit: _Visitor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search depth first, batching the words that use their edit budget at the same levels.

    A decrement for one word is an increment for the other, so the increment is only allowed after the decrement.
    A pair of words in different leaves is therefore found from one side only, and never from the shorter word.
    """
    num_words = vectors.shape[1]
    stack = [(0, np.arange(num_words), np.zeros(num_words, np.int64), (-1, +1))]
    while stack:
        depth, word_ids, nodes, edit_budget = stack.pop()
        should_descend = visit(depth, word_ids, nodes)
        word_ids = word_ids[should_descend]
        nodes = nodes[should_descend]
        if not len(word_ids):
            continue
        if depth == NUM_LETTER_GROUPS:
            yield word_ids, nodes
            continue
        counts = vectors[depth, word_ids]
        stack.append(
            (
                depth + 1,
                word_ids,
                nodes * _BRANCHING_FACTOR + counts % _BRANCHING_FACTOR,
                edit_budget,
            )
        )
        if edit_budget:
            edited_counts = counts + edit_budget[0]
            children = nodes * _BRANCHING_FACTOR + edited_counts % _BRANCHING_FACTOR
            stack.append(
                (
                    depth + 1,
                    word_ids[edited_counts >= 0],
                    children[edited_counts >= 0],
                    edit_budget[1:],
                )
            )


def _bits_below(depth: int | np.ndarray) -> int | np.ndarray:
    return _BITS_PER_LEVEL * (NUM_LETTER_GROUPS - depth)
