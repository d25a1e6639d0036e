import random

import numpy as np
import pytest

from scanward.llm.quality import (
    _extract_features,
    keep_high_quality_documents,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import make_documents, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, label int"
SYLLABLES = ("an", "ble", "er", "ing", "lo", "mi", "or", "sté", "th", "ü")


def make_synthetic_text(rng: random.Random, is_high_quality: bool) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        for _ in range(rng.randint(30, 120))
    ]
    low_quality_variants = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(sorted(words[:8] * 9)),
    ]
    return " ".join(words) if is_high_quality else rng.choice(low_quality_variants)


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str, int]]:
    rng = random.Random(7)
    return [
        (doc_id, make_synthetic_text(rng, doc_id % 4 > 0), int(doc_id % 4 > 0))
        for doc_id in range(500)
    ]


@pytest.fixture(scope="module")
def tables(spark, rows):
    edge_case_labels = [(1, 1), (1, None), (None, 0), (2, 7), (9_999, 0)]
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id, _, label in rows[:300]] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return make_documents(spark, [row[:2] for row in rows]), labels


def test_held_out_documents_are_classified_correctly(rows, tables):
    scored = score_quality(
        tables[0].filter("doc_id >= 300"), train_quality_model(*tables)
    ).collect()
    assert sum(row.predicted == rows[row.doc_id][2] for row in scored) >= 0.98 * len(
        scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_bounded_sample_is_independent_of_partitioning_and_duplicates(tables):
    docs, labels = tables
    sample_limits = {"sample_rows": 100, "sample_bytes": 40_000}
    model = train_quality_model(docs, labels, **sample_limits)
    assert (
        train_quality_model(
            docs.union(docs).repartition(7), labels, **sample_limits
        ).output
        == model.output
    ).all()
    assert (
        train_quality_model(docs, labels, sample_rows=100).output != model.output
    ).any()


def test_scores_full_text_and_handles_edge_case_rows(spark, tables):
    rng = random.Random(8)
    high_quality_text, low_quality_text = (
        "\n".join(make_synthetic_text(rng, is_high_quality) for _ in range(count))
        for is_high_quality, count in ((True, 50), (False, 900))
    )
    model = train_quality_model(*tables)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                (1, high_quality_text),
                (1, high_quality_text),
                (2, high_quality_text + low_quality_text),
                (None, None),
                (4, ""),
            ],
        )
    )
    scores = {
        row.doc_id: row.score
        for row in score_quality(docs.withColumn("score", docs.doc_id), model).collect()
    }
    assert scores[2] < 0.3 < scores[1] and 0 <= scores[None] == scores[4] <= 1
    filtered_docs = keep_high_quality_documents(docs.filter("doc_id < 3"), model)
    assert filtered_docs.columns == docs.columns and [
        row.doc_id for row in filtered_docs.collect()
    ] == [1, 1]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        score_quality(make_documents(spark, [(1, "anything")]), model).first().score
        == 0.5
    )
    assert score_quality(make_documents(spark, []), model).collect() == []


def test_scores_match_reference_forward_pass(tables):
    model = train_quality_model(*tables, sample_rows=50)
    for row in score_quality(tables[0], model).collect():
        vectors = [
            model.embeddings[bucket]
            for feature_group in _extract_features([row.text.encode()])
            for bucket in feature_group.symbols
        ]
        exp_logits = np.exp(
            np.mean(vectors, axis=0, dtype=float) @ model.output + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)
