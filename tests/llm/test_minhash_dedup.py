import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from scanward.llm import minhash_dedup, staging
from scanward.llm.minhash_dedup import drop_near_duplicates, minhash_groups
from scanward.llm.sequences import Sequences
from scanward.llm.tensored_bands import TensoredBands
from tests.llm.corpus import (
    are_similar,
    make_documents,
    apply_random_edits,
    shingle_set,
    with_conflicting_columns,
    words,
)


def brute_force_duplicate_groups(
    texts: dict[int, str], width: int, threshold_percent: int
) -> list[tuple]:
    shingles = {
        doc_id: shingle_set(text.encode().lower().split(), width)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in itertools.combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        is_candidate = right_id not in groups[left_id] and 100 * len(
            shingles[left_id]
        ) >= threshold_percent * len(shingles[right_id])
        if is_candidate and are_similar(
            shingles[left_id], shingles[right_id], threshold_percent
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(texts)
    ]


def test_for_recall_selects_expected_band_parameters():
    bands = TensoredBands.for_recall(0.8, 1e-5)
    assert bands == TensoredBands(minima=4, halves=24)
    assert bands.miss_probability(0.9) < 1e-10 and bands.miss_probability(0.2) > 0.998
    assert TensoredBands.for_recall(1, 1e-5).halves == 1


@pytest.mark.parametrize("shared, own", [(8, 1), (160, 20), (100, 50)])
def test_lsh_collision_rate_matches_predicted_probability(shared, own):
    num_pairs = 4_000
    bands = TensoredBands(minima=4, halves=4)
    hashes = np.random.default_rng(51).integers(
        2**64, size=(num_pairs, shared + 2 * own), dtype=np.uint64
    )
    left_sketches, right_sketches = (
        bands.sketch(Sequences(side.ravel(), np.arange(num_pairs + 1) * (shared + own)))
        for side in (hashes[:, own:], hashes[:, :-own])
    )
    has_collision = (
        (left_sketches == right_sketches)
        .reshape(num_pairs, 2, -1)
        .any(axis=2)
        .all(axis=1)
    )
    assert 1 - has_collision.mean() == pytest.approx(
        bands.miss_probability(shared / (shared + 2 * own)), abs=0.025
    )


@pytest.mark.parametrize(
    "width, percent, broadcast_bytes", [(2, 80, 0), (5, 60, 10**7)]
)
def test_groups_match_brute_force_reference(
    spark, monkeypatch, width, percent, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(52)
    originals = [words(rng, rng.randrange(12, 200)) for _ in range(30)]
    cluster_base = words(rng, 100)
    shared_prefix = words(rng, 80)
    long_doc = words(rng, 40_000)
    phrases = [[words(rng, 6) for _ in range(2)] for _ in range(14)]
    sequences = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(8))
        for _ in range(150)
    ]
    sequences += [
        apply_random_edits(rng, cluster_base, rng.randrange(3, 7)) for _ in range(150)
    ]
    sequences += [shared_prefix + words(rng, rng.randrange(8, 40)) for _ in range(80)]
    sequences += [
        [word for choices in phrases for word in rng.choice(choices)]
        for _ in range(150)
    ]
    sequences += itertools.accumulate(
        range(40),
        lambda version, _: apply_random_edits(rng, version, 4),
        initial=words(rng, 90),
    )
    sequences += [words(rng, rng.randrange(8), vocabulary=3) for _ in range(80)]
    sequences += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        long_doc[:20_000] + words(rng, 20_000),
    ]
    texts = {
        doc_id: rng.choice([" ", "\n\t"]).join(sequence).replace("w", rng.choice("wW"))
        for doc_id, sequence in zip(
            rng.sample(range(-50, 5_000), len(sequences)), sequences
        )
    }
    groups = minhash_groups(
        make_documents(spark, list(texts.items())),
        shingle_words=width,
        threshold=percent / 100,
    )
    assert sorted(groups.collect()) == brute_force_duplicate_groups(
        texts, width, percent
    )


def test_large_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, pair_counts = random.Random(53), []
    original = words(rng, 150, 10**6)
    shared_prefix = words(rng, 100, 10**6)
    sequences = [apply_random_edits(rng, original, 2) for _ in range(1_000)] + [
        original
    ] * 1_000
    sequences += [shared_prefix + words(rng, 20, 10**6) for _ in range(1_000)]

    def verify_spy(
        search, pairs, original_verify=minhash_dedup._BucketSearch._verified
    ):
        pair_counts.append(pairs.select("id", "other_id").distinct().count())
        return original_verify(search, pairs)

    monkeypatch.setattr(minhash_dedup._BucketSearch, "_verified", verify_spy)
    groups = minhash_groups(
        make_documents(spark, list(enumerate(map(" ".join, sequences)))),
        shingle_words=2,
    )
    assert sorted(row.doc_id for row in groups.filter("kept").collect()) == [
        0,
        *range(2_000, 3_000),
    ]
    assert sum(pair_counts) < 10 * len(sequences)


def test_uses_sort_merge_join_when_buckets_exceed_broadcast_limit(
    spark, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    rng, physical_plans = random.Random(54), []
    originals = [words(rng, 150, 10**6) for _ in range(20)]
    sequences = originals + [
        apply_random_edits(rng, original, 2) for original in originals
    ]

    def table_spy(scratch, df, original_table=staging.ScratchSpace.table):
        physical_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_table(scratch, df)

    monkeypatch.setattr(staging.ScratchSpace, "table", table_spy)
    groups = minhash_groups(
        make_documents(spark, list(enumerate(map(" ".join, sequences)))),
        shingle_words=2,
    )
    assert [row.component_id for row in sorted(groups.collect())] == [*range(20)] * 2
    assert set(re.findall(r"(\w+Join) \[bucket#", "".join(physical_plans))) == {
        "SortMergeJoin"
    }


def test_broadcasts_compact_filter_when_join_side_exceeds_operator_limit(
    spark, monkeypatch
):
    facts = spark.range(200_000).selectExpr("id", "xxhash64(id) AS half")
    broadcast_row_counts = []

    def broadcast_spy(df, original_broadcast=staging.F.broadcast):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(staging.F, "broadcast", broadcast_spy)
    with staging.ScratchSpace(spark, broadcast_bytes=10**6) as scratch:
        matches = scratch.join_rare_matches(
            facts, facts.filter("id % 2 = 0").select("half"), "half"
        )
        assert matches.selectExpr("count(*)", "max(id % 2)").first() == (100_000, 0)
    assert 0 < sum(broadcast_row_counts) <= 2**15


def test_handles_edge_case_rows(spark):
    retained_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "other"),
        (None, "alone"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "É b"),
    ]
    duplicate_rows = [(2, "A  B\nc"), (None, "a b c"), (3, "OTHER"), (8, "É B")]
    docs = with_conflicting_columns(
        make_documents(spark, [*retained_rows, (9, "é b"), *duplicate_rows])
    ).selectExpr("*", "1 AS dropped")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [*retained_rows, (9, "é b")]
    )
    assert minhash_groups(make_documents(spark, [])).collect() == []
