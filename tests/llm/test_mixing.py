import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from scanward.llm import mixing
from scanward.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.corpus import with_conflicting_columns

DOC_SCHEMA = "doc_id bigint, source string, text string"


def compute_capped_targets(
    sizes: dict, weights: dict, total: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        words_per_weight = (total - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: words_per_weight * weights[source] for source in sizes
        } | capped
        newly_capped = {
            source: max_copies * size
            for source, size in sizes.items()
            if targets[source] > max_copies * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_source_word_counts_are_within_half_a_document_of_target(spark):
    rng = random.Random(10)
    doc_counts = {"B": 20, "a": 700, "b": 150, "z": 60, "é": 1, "😀": 30, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, source, "w\t" * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    plans = [
        sorted(
            plan_mix(df, cyclic_weights(df, (5, 2, 1)), budget=1.5, fan_in=10).collect()
        )
        for df in (docs, docs.repartition(7))
    ]
    assert plans[0] == plans[1]

    source_sizes, sampled_words = Counter(), Counter()
    for (_, source, text), row in zip(rows, plans[0], strict=True):
        assert row.size == len(text.split()) and row.taken == row.copies * row.size
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 2
        source_sizes[source] += row.size
        sampled_words[source] += row.taken
    targets = compute_capped_targets(
        source_sizes,
        dict(zip(doc_counts, (5, 2, 1) * 3)),
        1.5 * source_sizes.total(),
        2,
    )
    assert {row.source: row.target for row in plans[0]} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plans[0]} == source_sizes
    assert all(
        abs(sampled_words[source] - targets[source]) <= 30 for source in doc_counts
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = spark.createDataFrame(
        [(doc_id, "only", "w " * (1 if doc_id % 2 else 20)) for doc_id in range(6_000)],
        DOC_SCHEMA,
    )
    plan = plan_mix(docs, cyclic_weights(docs, (1,)), budget=0.3, fan_in=100)
    assert dict(plan.groupBy("size").avg("copies").collect()) == pytest.approx(
        {1: 0.3, 20: 0.3}, abs=0.03
    )


def test_node_rounding_matches_exact_pivotal_method():
    rng = random.Random(3)
    sizes = [rng.randint(1, 50) for _ in range(200)]
    probabilities, random_draws = ([rng.random() for _ in sizes] for _ in range(2))
    allocations = [
        Fraction(probability) * size for probability, size in zip(probabilities, sizes)
    ]
    pivot = 0
    for i in range(1, len(sizes)):
        gain = min(sizes[pivot] - allocations[pivot], allocations[i])
        loss = min(allocations[pivot], sizes[i] - allocations[i])
        delta = gain if random_draws[i] < loss / (gain + loss) else -loss
        allocations[pivot], allocations[i] = (
            allocations[pivot] + delta,
            allocations[i] - delta,
        )
        pivot = i if allocations[pivot] in (0, sizes[pivot]) else pivot
    node_rows = [
        {
            "source": "a",
            "doc_id": i,
            "source_docs": 200,
            "words": size,
            "copies": probability,
            "node": 0,
            "coin": draw,
        }
        for i, (size, probability, draw) in enumerate(
            zip(sizes, probabilities, random_draws)
        )
    ]
    rounded = pa.Table.from_batches(
        mixing._round_within_nodes(pa.Table.from_pylist(node_rows).to_batches(64))
    ).sort_by("doc_id")
    assert rounded["copies"].to_pylist() == pytest.approx(
        [float(allocation / size) for allocation, size in zip(allocations, sizes)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x"),
        (2, "a", None),
        (3, "void", ""),
        (4, "unweighted", "x " * 90_000),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    weights = spark.createDataFrame(
        [("a", 0.5), (None, 1.0), ("void", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan = plan_mix(docs, weights)
    assert Counter(
        (row.doc_id, row.target, row.taken) for row in plan.collect()
    ) == Counter([(1, 8, 4), (1, 8, 4), (None, 2, 2), (2, 8, 0), (3, 0, 0), (4, 0, 0)])
    mixed = apply_mix(docs, plan)
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert Counter((row.doc_id, row.copy_no) for row in mixed.collect()) == {
        (1, 1): 2,
        (1, 2): 2,
        (None, 1): 1,
        (None, 2): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], DOC_SCHEMA)
    assert apply_mix(docs, plan_mix(docs, cyclic_weights(docs, (1, 2)))).collect() == []
