"""Group rare spelling variants of a word under its canonical spelling.

Two words are *near* if their edit distance is 1: one code point is inserted, deleted or substituted. Near words are
found using a trie over letter frequency vectors (see `letter_trie`). The trie is range-partitioned into shards of
bounded size, each query word is routed to the shards its search can reach, and a task searches one shard at a time.
Candidates in the matching leaves are then verified. A search has at most 232 paths, regardless of vocabulary size.
"""

import functools
import itertools
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from scanward.arguments import require_between
from scanward.llm.letter_trie import (
    LetterTrie,
    frequency_vectors,
    encode_leaf_keys,
    shards_to_visit,
)
from scanward.llm.sequences import Sequences, decode_texts, map_texts, hash_pairs
from scanward.llm.staging import ScratchSpace, broadcast_if_small
from scanward.operators.ordering import with_row_numbers
from scanward.workspace import materialize

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5
SHARD_WORDS = 2**15
LEAF_WORDS = 256
# Beyond this count, shards grow in size instead. This caps the shard boundaries sent to every task at 8 MiB.
MAX_SHARDS = 2**20

_WORD_PAIR_SCHEMA = "word string, other string"


def word_occurrences(
    docs: DataFrame, *, letters: str = LATIN_LETTERS, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Return (doc_id, word) for each maximal run of `letters` in `docs` at least `min_letters` long, lowercasing A-Z.

    Texts are never truncated, and null or empty texts produce no words. Every row is processed regardless of its id,
    including duplicates. Other columns are ignored.
    """
    require_between("min_letters", min_letters, 1)
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_letters},}}"), 0)
    word = col("word")
    # `translate` is slow, so skip it for words that are already lowercase, as most are.
    lowercased = when(word == lower(word), word).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame,
    *,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return (word, n) for each `word` of at least `min_letters` code points that occurs at least `min_count` times."""
    require_between("min_count", min_count, 1)
    word_counts = occurrences.groupBy("word").agg(
        count_if(length("word") >= min_letters).alias("n")
    )
    return word_counts.filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    *,
    dominance: int = DOMINANCE_RATIO,
    shard_words: int = SHARD_WORDS,
    leaf_words: int = LEAF_WORDS,
) -> DataFrame:
    """Return one row (word, form, root, n, n_near, form_n) for each word in `vocabulary` (word, n).

    `n_near` is the number of near words. The most frequent one, with ties broken by ascending code point order,
    becomes the word's `form` if it is at least `dominance` times as frequent; otherwise `form` and `form_n` are null.
    Following `form` links transitively gives the `root`, which identifies the group. `shard_words` and `leaf_words`
    only control how the work is partitioned.

    Words may have any length. Rows without a non-empty word and a positive count are dropped, and the counts of
    duplicate words are summed. Other columns are ignored, and empty input produces empty output.
    """
    require_between("dominance", dominance, 2)
    require_between("shard_words", shard_words, 1)
    require_between("leaf_words", leaf_words, 1)
    with ScratchSpace(vocabulary.sparkSession) as scratch:
        word_counts = (
            vocabulary.filter("word != '' AND n > 0")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        words = scratch.table(word_counts.withColumn("leaf", _leaf_id("word")))
        pairs = _find_near_pairs(words.drop("n"), shard_words, leaf_words, scratch)
        neighbours = (
            pairs.union(pairs.select("other", "word"))
            .join(words.selectExpr("word AS other", "n AS other_n"), "other")
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                F.min(struct(-col("other_n"), "other", "other_n")).alias("best"),
            )
        )
        dominant_neighbour = when(
            col("best.other_n") >= dominance * col("n"), col("best")
        )
        word_forms = scratch.table(
            words.join(neighbours, "word", "left").select(
                "word",
                dominant_neighbour["other"].alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                dominant_neighbour["other_n"].alias("form_n"),
            )
        )
        with_roots = word_forms.join(
            _resolve_roots(word_forms, scratch), "word", "left"
        )
        root = coalesce("root", "word").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _find_near_pairs(
    words: DataFrame, shard_words: int, leaf_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row (word, other) for each unordered pair of near words in `words` (word, leaf).

    Anagrams share a leaf, so leaf size is unbounded. A leaf with more than `leaf_words` words is therefore stored in
    the trie without its words, and queries that reach it fall back to a join for verification.
    """
    oversized_leaves = scratch.table(
        words.groupBy("leaf").count().filter(col("count") > leaf_words).select("leaf")
    )
    oversized_lookup = broadcast_if_small(oversized_leaves)
    entries = words.join(oversized_lookup, "leaf", "left_anti").unionByName(
        oversized_leaves, allowMissingColumns=True
    )
    boundaries = _compute_shard_boundaries(entries.select("leaf"), shard_words)

    @arrow_udf("bigint")
    def assign_shard(leaves: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, leaves.to_numpy(), "right"))

    queries = words.select("word").mapInArrow(
        functools.partial(_route_to_shards, boundaries), "shard bigint, word string"
    )
    candidates = (
        entries.select(assign_shard("leaf").alias("shard"), "leaf", "word")
        .unionByName(queries, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, col("shard").cast("int"))
        .sortWithinPartitions(asc_nulls_last("leaf"))
        .mapInArrow(_search_shard, _WORD_PAIR_SCHEMA)
    )
    is_near = levenshtein("word", "other", 1) == 1
    candidates = scratch.table(candidates.filter(isnull("other") | is_near))
    pairs = candidates.filter("other IS NOT NULL")
    if not oversized_leaves.isEmpty():
        fallback_queries = candidates.filter("other IS NULL").select("word").distinct()
        pairs = pairs.union(
            _join_on_deletion_hashes(
                fallback_queries, words.join(oversized_lookup, "leaf", "left_semi")
            ).filter(is_near)
        )
    return scratch.table(
        pairs.selectExpr(
            "least(word, other) AS word", "greatest(word, other) AS other"
        ).distinct()
    )


def _compute_shard_boundaries(leaves: DataFrame, shard_words: int) -> np.ndarray:
    """Return the starting leaf key of every shard except the first, in ascending order."""
    shard_size = max(shard_words, math.ceil(leaves.count() / MAX_SHARDS))
    boundary_rows = with_row_numbers(leaves, ["leaf"]).filter(
        col("row_no") % shard_size == 0
    )
    return np.unique(boundary_rows.select("leaf").toArrow()["leaf"].to_numpy())


def _route_to_shards(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_indices, shards = shards_to_visit(
            frequency_vectors(batch["word"].to_pylist()), cuts
        ).T
        yield pa.record_batch(
            {"shard": shards, "word": batch["word"].take(word_indices)}
        )


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard from its entries, which arrive first sorted by leaf, then stream queries (null leaf) against it."""
    entries = []
    for batch in batches:
        entries.append(batch.filter(batch["leaf"].is_valid()))
        if batch["leaf"].null_count:
            batches = itertools.chain([batch.filter(batch["leaf"].is_null())], batches)
            break
    if sum(map(len, entries)):
        shard = _Shard(pa.concat_batches(entries))
        for batch in batches:
            yield from shard.candidates(batch["word"])


class _Shard:
    """One partition of the trie and the words in its leaves. An oversized leaf holds a single null placeholder."""

    def __init__(self, entries: pa.RecordBatch):
        self._words = entries["word"]
        self._leaves = entries["leaf"].to_numpy()
        self._trie = LetterTrie(self._leaves)
        self._is_crowded = self._words.is_null().to_numpy(zero_copy_only=False)
        word_list = pc.fill_null(self._words, "").to_pylist()
        self._lengths = np.array(list(map(len, word_list)))
        self._heads, self._tails = _hash_halves(word_list, 0)

    def candidates(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """Pair each query with the words in its matching leaves that share a half, as one edit changes only one half."""
        word_list = words.to_pylist()
        lengths = np.array(list(map(len, word_list)))
        heads, tails = np.stack(
            [_hash_halves(word_list, 0), _hash_halves(word_list, 1)], axis=1
        )
        for queries, leaves in self._trie.search(frequency_vectors(word_list)):
            starts, ends = (
                np.searchsorted(self._leaves, leaves, side)
                for side in ("left", "right")
            )
            query_idx = np.repeat(queries, ends - starts)
            entry_idx = np.arange(len(query_idx)) + np.repeat(
                ends - np.cumsum(ends - starts), ends - starts
            )
            gap = (lengths[query_idx] > self._lengths[entry_idx]).astype(np.intp)
            shares_half = (heads[gap, query_idx] == self._heads[entry_idx]) | (
                tails[gap, query_idx] == self._tails[entry_idx]
            )
            mask = shares_half | self._is_crowded[entry_idx]
            yield pa.record_batch(
                {
                    "word": words.take(query_idx[mask]),
                    "other": self._words.take(entry_idx[mask]),
                }
            )


def _hash_halves(words: list[str], gap: int) -> np.ndarray:
    """Hash the first and second half of each word, skipping `gap` letters in the middle."""
    midpoints = [(len(word) - gap) // 2 for word in words]
    heads = [hash(word[:midpoint]) for word, midpoint in zip(words, midpoints)]
    return np.array(
        [
            heads,
            [hash(word[midpoint + gap :]) for word, midpoint in zip(words, midpoints)],
        ],
        np.int64,
    )


def _join_on_deletion_hashes(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return (word, other) where a query minus one letter equals an entry, whole or with the same position deleted."""
    deletions = queries.select(
        "word", posexplode(_deletion_hashes("word")).alias("place", "rest")
    ).filter("place > 0")
    probes = deletions.withColumn("place", explode(array("place", lit(0))))
    index = entries.select(
        col("word").alias("other"),
        posexplode(_deletion_hashes("word")).alias("place", "rest"),
    )
    return (
        probes.join(index, ["place", "rest"])
        .filter("word != other")
        .select("word", "other")
    )


def _deletion_hashes(word_col: str) -> Column:
    """Return the hash of the whole word followed by the hash of each single-letter deletion, in linear time."""

    def hash_word(letters: np.ndarray) -> np.ndarray:
        positions = np.arange(1, len(letters) + 1)
        hashes = hash_pairs(letters, positions)
        shifted_hashes = hash_pairs(letters, positions - 1)
        prefix_sums = np.cumsum(hashes) - hashes
        suffix_sums = shifted_hashes.sum() - np.cumsum(shifted_hashes)
        return np.append(hashes.sum(), prefix_sums + suffix_sums).view(np.int64)

    def hash_words(words: list[bytes]) -> pa.Array:
        return pa.array(
            map(hash_word, Sequences.of_characters(decode_texts(words)).split()),
            pa.list_(pa.int64()),
        )

    return map_texts(word_col, hash_words, "array<bigint>")


def _leaf_id(word_col: str) -> Column:
    return map_texts(
        word_col,
        lambda words: pa.array(
            encode_leaf_keys(frequency_vectors(decode_texts(words)))
        ),
        "bigint",
    )


def _resolve_roots(word_forms: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (word, root) for words with a `form` by pointer jumping, which doubles the links followed on each pass."""
    pointers = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_pointers = broadcast_if_small(pointers.toDF("root", "further"))
        joined = scratch.table(pointers.join(next_pointers, "root", "left"))
        pointers = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
