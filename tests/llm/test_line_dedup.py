import random
from collections import Counter

import pytest

from scanward.llm import line_dedup, staging
from scanward.llm.line_dedup import mark_repeated_lines, remove_repeated_lines
from scanward.llm.set_filters import Threshold
from scanward.llm.set_partitions import (
    find_candidate_pairs,
    build_index_keys,
    build_probe_keys,
)
from tests.llm.corpus import (
    are_similar,
    make_documents,
    apply_random_edits,
    shingle_set,
    with_conflicting_columns,
    words,
)


def make_corpus() -> list[tuple[int, str]]:
    rng = random.Random(2)
    originals = [words(rng, rng.randrange(6, 150)) for _ in range(40)]
    cluster_base = words(rng, 110)
    long_line = words(rng, 20_000)
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(250)
    ]
    lines += [
        " ".join(apply_random_edits(rng, cluster_base, rng.randrange(1, 4)))
        for _ in range(150)
    ]
    lines += [
        " ".join(words(rng, rng.randrange(1, 9), vocabulary=6)) for _ in range(150)
    ]
    lines += [
        " ".join(cluster_base),
        " ".join(long_line),
        " ".join(apply_random_edits(rng, long_line, 200)),
    ]
    lines += [
        "",
        "",
        " \t",
        " \t",
        "Read more",
        "READ\t more\r",
        " read  more ",
        "read less",
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    return list(zip(rng.sample(range(-20, 900), len(texts)), texts))


@pytest.mark.parametrize("numpy_shingles", [False, True])
@pytest.mark.parametrize(
    "width, percent, broadcast_bytes", [(5, 80, 0), (1, 75, 10**7)]
)
def test_removes_line_iff_similar_to_an_earlier_line(
    spark, monkeypatch, width, percent, broadcast_bytes, numpy_shingles
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    rows, seen, expected = make_corpus(), [], {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            shingles = shingle_set(line.lower().split(), width)
            retained_lines += (
                []
                if any(are_similar(shingles, earlier, percent) for earlier in seen)
                else [line]
            )
            seen.append(shingles)
        expected[doc_id] = "\n".join(retained_lines)
    rows += rows[::3]
    docs = make_documents(spark, rows)
    deduplicated = remove_repeated_lines(
        docs,
        shingle_words=width,
        threshold=percent / 100,
        numpy_shingles=numpy_shingles,
    )
    assert sorted(deduplicated.collect()) == sorted(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )


def make_templated_lines(count: int) -> list[list[str]]:
    """Generate lines of 24 sentence slots with 3 variants each. Every tenth line resamples 3 slots of an earlier one."""
    rng = random.Random(4)
    slot_variants = [
        [words(rng, rng.randrange(7, 14)) for _ in range(3)] for _ in range(24)
    ]
    lines = []
    for i in range(count):
        sampled = [rng.choice(variants) for variants in slot_variants]
        base_line, resampled_slots = (
            rng.choice(lines) if i % 10 == 9 else sampled
        ), rng.sample(range(24), 3)
        lines.append(
            [
                sampled[slot] if slot in resampled_slots else base_line[slot]
                for slot in range(24)
            ]
        )
    return [[word for sentence in line for word in sentence] for line in lines]


def test_finds_all_templated_near_duplicates_without_candidate_pair_explosion(
    spark, monkeypatch
):
    original_verify = line_dedup._verified
    candidate_counts = []

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    lines = make_templated_lines(1_000)
    shingle_sets = [frozenset(map(hash, shingle_set(line, 5))) for line in lines]
    expected = {
        i
        for i, shingles in enumerate(shingle_sets)
        if any(are_similar(shingles, earlier, 80) for earlier in shingle_sets[:i])
    }
    marked = mark_repeated_lines(
        make_documents(spark, list(enumerate(map(" ".join, lines))))
    )
    assert {row.doc_id for row in marked.collect() if row.repeated_lines} == expected
    assert 20 < len(expected) < 100
    assert candidate_counts[-1] < 5 * len(lines)


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_partition_filter_has_no_false_negatives_across_set_sizes(spark, percent):
    rng = random.Random(percent)
    token_sets = [
        set(rng.sample(range(max_size), max_size - rng.randrange(max_size // 4 + 1)))
        for max_size in range(1, 70)
        for _ in range(3)
    ]
    rows = [
        (set_id, len(tokens), sorted(tokens))
        for set_id, tokens in enumerate(token_sets)
    ]
    df = spark.createDataFrame(rows, "id bigint, size bigint, tokens array<bigint>")
    threshold = Threshold.of(percent / 100)
    candidates = find_candidate_pairs(
        build_probe_keys(df, threshold), build_index_keys(df, threshold), threshold
    )
    similar_pairs = {
        (a, b)
        for a, left in enumerate(token_sets)
        for b, right in enumerate(token_sets)
        if are_similar(left, right, percent)
    }
    assert {(a, b) for a, b in similar_pairs if a != b} <= set(
        map(tuple, candidates.collect())
    )


def test_minimum_line_length_for_near_duplicate_match(spark):
    texts = ["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"]
    marked = mark_repeated_lines(make_documents(spark, list(enumerate(texts))))
    assert [row.doc_id for row in marked.collect() if row.repeated_lines] == [1]


def test_numpy_shingles_distinguish_words_and_handle_blank_lines(spark):
    distinct_words = [
        "a",
        "a\0",
        "\0a",
        "abcdefgh",
        "abcdefgh\0",
        "abcdefgh12345678",
        "12345678abcdefgh",
        "é" * 100_000,
    ]
    texts = [*distinct_words, "é" * 99_999 + "è", "É" * 100_000]
    marked = mark_repeated_lines(
        make_documents(spark, list(enumerate(texts))), numpy_shingles=True
    )
    assert [row.doc_id for row in marked.collect() if row.repeated_lines] == [
        len(texts) - 1
    ]
    assert (
        mark_repeated_lines(make_documents(spark, [(1, " \n\t")]), numpy_shingles=True)
        .first()
        .repeated_lines
        == []
    )


@pytest.mark.parametrize("numpy_shingles", [False, True])
def test_handles_null_empty_and_duplicate_rows(spark, numpy_shingles):
    rows = [
        (None, "menu\nfirst"),
        (1, "Menu\n\nown\nown"),
        (2, "twin"),
        (2, "twin"),
        (3, "menu\n \nown"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = remove_repeated_lines(
        docs, drop_emptied=True, numpy_shingles=numpy_shingles
    )
    assert deduplicated.columns == docs.columns
    expected = [
        (None, "menu\nfirst"),
        (1, "\nown"),
        (2, "twin"),
        (2, "twin"),
        (4, None),
        (5, ""),
    ]
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_repeated_lines(make_documents(spark, [])).collect() == []
