import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanward.llm import staging
from scanward.llm.divide_skip import InvertedIndex, merge_skip
from scanward.llm.jaccard_join import (
    keep_one_per_group,
    near_duplicate_groups,
    similar_pairs,
)
from scanward.llm.set_filters import Threshold
from tests.llm.corpus import (
    are_similar,
    make_documents,
    apply_random_edits,
    shingle_set,
    with_conflicting_columns,
    words,
)


def make_corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        "a a a a a a a",
        "a a a a a",
    ]
    boilerplate = words(rng, 12)
    cluster_base = words(rng, 90)
    chain_doc = words(rng, 120)
    for _ in range(25):
        original = words(rng, rng.randrange(8, 200)) + boilerplate
        texts += [
            " ".join(apply_random_edits(rng, original, num_edits))
            for num_edits in (0, 0, 1, 2, 4)
        ]
    texts += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randrange(5)))
        for _ in range(150)
    ]
    for _ in range(40):
        chain_doc = apply_random_edits(rng, chain_doc, 2)
        texts.append("\n".join(chain_doc).upper())
    long_doc = words(rng, 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 300)),
        " ".join(long_doc[:15_000] + words(rng, 15_000)),
    ]
    return list(zip(rng.sample(range(-50, 5_000), len(texts)), texts))


def build_shingle_sets(rows: list[tuple], width: int) -> dict[int, frozenset]:
    return {
        doc_id: shingle_set((text or "").encode().lower().split(), width)
        for doc_id, text in rows
    }


@pytest.mark.parametrize(
    "width, percent, shard_shingles, broadcast_bytes",
    [(4, 85, 400, 0), (5, 80, 10**6, 10**7)],
)
def test_groups_match_brute_force_connected_components(
    spark, monkeypatch, width, percent, shard_shingles, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_corpus()
    shingles = build_shingle_sets(rows, width)
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if group_ids[left] != group_ids[right] and are_similar(
            shingles[left], shingles[right], percent
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    groups = near_duplicate_groups(
        make_documents(spark, rows),
        shingle_words=width,
        threshold=percent / 100,
        shard_shingles=shard_shingles,
    )
    assert sorted(map(tuple, groups.collect())) == sorted(
        (i, len(shingles[i]), group_ids[i]) for i in shingles
    )


def test_similar_pairs_returns_each_matching_pair_of_distinct_sets_once(spark):
    rows = make_corpus()
    shingles = build_shingle_sets(rows, 5)
    class_ids = {
        i: min(j for j in shingles if shingles[j] == shingles[i]) if shingles[i] else i
        for i in shingles
    }
    expected = [
        (
            left,
            right,
            len(shingles[left] & shingles[right])
            / len(shingles[left] | shingles[right]),
        )
        for left, right in itertools.combinations(sorted(set(class_ids.values())), 2)
        if are_similar(shingles[left], shingles[right], 80)
    ]
    membership, pairs = similar_pairs(make_documents(spark, rows), shard_shingles=1_000)
    assert {row.doc_id: row.class_id for row in membership.collect()} == class_ids
    assert sorted(map(tuple, pairs.collect())) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    # A Jaccard similarity of 4/5 meets the 0.8 threshold exactly; 3/4 falls below it.
    rows = [
        (7, "a b c d e"),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "a b c d e"),
        (9, "p q r s"),
        (9, "p q r"),
    ]
    rows += [(None, "alone"), (1, None), (2, "")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = keep_one_per_group(docs, shingle_words=1)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(3, "a b c d"), *rows[4:]]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


@given(st.lists(st.sets(st.integers(0, 20), min_size=1), max_size=8), st.integers(1, 5))
def test_merge_skip_finds_all_values_meeting_min_occurrences(
    posting_lists, min_occurrences
):
    counts = Counter(value for postings in posting_lists for value in postings)
    expected = sorted(entry for entry in counts.items() if entry[1] >= min_occurrences)
    assert (
        list(
            merge_skip(
                [sorted(postings) for postings in posting_lists], min_occurrences
            )
        )
        == expected
    )


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.sampled_from([30, 80, 100]),
)
def test_inverted_index_matches_brute_force_search(token_sets, percent):
    query, *indexed_sets = token_sets
    index = InvertedIndex(
        [np.array(sorted(tokens)) for tokens in indexed_sets],
        Threshold.of(percent / 100),
    )
    actual = [
        set_id
        for set_id, _ in index.similar_to(
            np.array(sorted(query)), np.ones(len(indexed_sets), bool)
        )
    ]
    assert actual == [
        set_id
        for set_id, tokens in enumerate(indexed_sets)
        if are_similar(query, tokens, percent)
    ]
