import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from scanward.llm import staging
from scanward.llm.decontamination import (
    THRESHOLD,
    default_radius,
    drop_contaminated,
    find_leaks,
)
from scanward.llm.simhash import hamming_join, window_fingerprints
from scanward.llm.staging import ScratchSpace
from tests.llm.corpus import (
    are_similar,
    make_documents,
    apply_random_edits,
    shingle_set,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"
RADIUS = default_radius(THRESHOLD)


def compute_simhash(hashes: set[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("longest", [127, 128])
def test_window_fingerprints_match_reference_simhash(spark, longest):
    rng = random.Random(3)
    hash_pool = [signed(rng.getrandbits(64)) for _ in range(60)]
    rows = [
        (size, rng.choices(hash_pool, k=count))
        for size, count in ((1, 3), (2, 9), (10, 4), (10, 40), (126, 200))
    ]
    rows.append((longest, [-1 - i for i in range(longest)]))
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "n int, n_words int, words array<bigint>",
    )
    assert sorted(window_fingerprints(df, "n", longest).collect()) == [
        (n, size, start, signed(compute_simhash(set(hashes[start : start + size]))))
        for n, (size, hashes) in enumerate(rows)
        for start in range(max(len(hashes) - size, 0) + 1)
    ]


@pytest.mark.parametrize(
    "radius, evenly_spread", [(15, 0x000F_000F_0007_000F), (23, 0x0707_0707_0307_0707)]
)
def test_hamming_join_finds_all_pairs_within_radius(spark, radius, evenly_spread):
    rng = random.Random(4)
    indexed = [rng.getrandbits(64) for _ in range(10)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for value in indexed
        for num_flips in range(28)
    ]
    # Worst case for the block index: the flipped bits are spread as evenly as possible across the blocks.
    probes.append(indexed[0] ^ evenly_spread)
    all_pairs = [
        (p, i, (probe ^ value).bit_count())
        for p, probe in enumerate(probes)
        for i, value in enumerate(indexed)
    ]
    dfs = [
        spark.createDataFrame(
            list(enumerate(map(signed, values))), f"{name} int, fingerprint bigint"
        )
        for name, values in (("probe", probes), ("entry", indexed))
    ]
    with ScratchSpace(spark) as scratch:
        actual = hamming_join(*dfs, [], radius, scratch).collect()
    assert sorted(map(tuple, actual)) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_find_leaks_matches_brute_force_window_search(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(5)
    template = words(rng, 12)
    items = [words(rng, rng.randrange(5, 70)) for _ in range(6)] + [
        template + words(rng, 9) for _ in range(6)
    ]
    texts = [
        words(rng, rng.randrange(30))
        + apply_random_edits(rng, item, num_edits)
        + words(rng, rng.randrange(30))
        for item in items
        for num_edits in range(4)
    ]
    # Item lengths on either side of the shingle width and the narrowest SimHash counter's limit, plus a repetitive item.
    edge_cases = [words(rng, count) for count in (1, 4, 127, 128, 1_000)] + [
        words(rng, 7) * 4
    ]
    texts += [
        variant
        for item in edge_cases
        for variant in (item, words(rng, 9) + item, item[: len(item) // 2], item[1:])
    ]
    verbatim_leaks = {(4 * item_id, item_id) for item_id in range(len(items))}
    verbatim_leaks |= {
        (texts.index(item), len(items) + i) for i, item in enumerate(edge_cases)
    }
    items += edge_cases
    texts += [
        words(rng, 80),
        template + words(rng, 20),
        items[0],
        items[1][:-2],
        items[2] + items[3] + items[2],
    ]
    vocabulary = spark.createDataFrame(
        [(word,) for word in {word for text in texts + items for word in text}],
        "word string",
    )
    word_hashes = dict(vocabulary.select("word", xxhash64("word")).collect())
    item_frequency = Counter(
        shingle for item in items for shingle in shingle_set(item, 5)
    )

    def sum_idf_weights(shingles: frozenset) -> int:
        return sum(
            round(1000 * math.log1p(len(items) / item_frequency.get(shingle, 1)))
            for shingle in shingles
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            candidates = []
            for start in range(max(len(text) - len(item), 0) + 1):
                window = text[start : start + len(item)]
                window_set = shingle_set(window, 5)
                item_set = shingle_set(item, 5)
                if (
                    window_set & item_set
                    and (
                        similarity := sum_idf_weights(window_set & item_set)
                        / sum_idf_weights(window_set | item_set)
                    )
                    >= 0.5
                ):
                    window_hash, item_hash = [
                        compute_simhash({word_hashes[word] for word in tokens})
                        for tokens in (window, item)
                    ]
                    candidates.append(
                        (-similarity, (window_hash ^ item_hash).bit_count(), start)
                    )
            if best := min(
                (candidate for candidate in candidates if candidate[1] <= RADIUS),
                default=None,
            ):
                expected.append((doc_id, item_id, -best[0], *best[1:], len(item)))
    docs = make_documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark = spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEM_SCHEMA
    )
    assert sorted(map(tuple, find_leaks(docs, benchmark).collect())) == expected
    assert verbatim_leaks <= {leak[:2] for leak in expected}


def test_default_radius_has_high_recall_for_leaks_meeting_threshold(spark):
    rng = random.Random(8)
    items = [words(rng, 40, 10**6) for _ in range(200)]
    perturbations = {
        "two words changed": lambda item: [
            *item[:10],
            "x",
            *item[11:30],
            "y",
            *item[31:],
        ],
        "three quarters inside a text": lambda item: words(rng, 50, 10**6)
        + item[:30]
        + words(rng, 50, 10**6),
        "another answer": lambda item: item[:30] + words(rng, 10, 10**6),
        "exactly at the threshold": lambda item: item[:28] + words(rng, 12, 10**6),
    }
    texts = [perturb(item) for perturb in perturbations.values() for item in items]
    docs = make_documents(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    benchmark = spark.createDataFrame(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)], ITEM_SCHEMA
    )
    for text, item in zip(texts, items * len(perturbations)):
        assert any(
            are_similar(
                shingle_set(text[start : start + 40], 5), shingle_set(item, 5), 50
            )
            for start in (0, 50)
        )
    leak_counts = Counter(
        list(perturbations)[row.doc_id // len(items)]
        for row in find_leaks(docs, benchmark).collect()
    )
    assert min(leak_counts[name] for name in perturbations) >= 0.9 * len(items)


def test_drops_reformatted_partial_and_embedded_leaks_and_keeps_clean_edge_cases(spark):
    rng = random.Random(6)
    question, answer, essay = (" ".join(words(rng, count)) for count in (30, 12, 400))
    items = [
        (1, f"{question}\n{answer}"),
        (1, f"{question}\n{answer}"),
        (None, essay),
        (3, None),
        (4, ""),
        (5, "yes or no"),
    ]
    contaminated_rows = [
        (1, re.sub(" ", ",\n", f"{question} {answer}").upper()),
        (2, f"{question} is a question"),
        (4, "Yes, or no?"),
        (3, " ".join([*words(rng, 40_000), question, answer])),
        (None, " ".join(essay.split()[90:380])),
    ]
    clean_rows = [
        (1, "shares only its id"),
        (5, None),
        (6, ""),
        (7, "yes and no"),
        (7, "yes and no"),
        (None, question[:40]),
    ]
    clean_rows.append((8, " ".join(essay.split()[90:210])))
    docs = with_conflicting_columns(
        make_documents(spark, contaminated_rows + clean_rows)
    )
    decontaminated = drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert decontaminated.columns == docs.columns
    assert Counter(row[:2] for row in decontaminated.collect()) == Counter(clean_rows)


def test_empty_input_returns_no_leaks(spark):
    rows = [(1, "one two three four five six")]
    assert (
        find_leaks(
            make_documents(spark, rows), spark.createDataFrame([], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents(spark, []), spark.createDataFrame(rows, ITEM_SCHEMA)
        ).collect()
        == []
    )
