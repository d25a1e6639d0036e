"""Tests for periodic run detection. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from fractions import Fraction

import pytest

from scanward.llm.periodic_runs import find_runs
from scanward.llm.plans import periodic_run_report
from tests.llm.corpus import make_documents, with_conflicting_columns, words


def brute_force_periodic_runs(
    sequence: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    min_period_by_span = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        start = 0
        for i in range(len(sequence) - period + 1):
            if i + period == len(sequence) or sequence[i] != sequence[i + period]:
                if i + period - start >= max(min_words, min_repeats * period):
                    min_period_by_span.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeated_words(sequence: list, runs: list[tuple]) -> list:
    repeat_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in repeat_indices]


def expected_report_row(doc_id: int, sequence: list[bytes]) -> tuple:
    runs = brute_force_periodic_runs(sequence)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (serialized_runs, b" ".join(remove_repeated_words(sequence, runs)))
    ]
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def make_repetitive_sequences() -> list[list[str]]:
    rng = random.Random(31)

    def make_nested_repeats(depth: int) -> list[str]:
        if not depth:
            return words(rng, rng.randrange(1, 6), vocabulary=3)
        unit = make_nested_repeats(depth - 1) + words(
            rng, rng.randrange(3), vocabulary=3
        )
        return (unit * 6)[: rng.randrange(len(unit), 5 * len(unit))]

    fibonacci = [["a"], ["a", "b"]]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    # Boundary cases: periods around powers of two, with exactly three repeats or one word fewer.
    boundary_cases = [
        (words(rng, period) * 3)[: 3 * period - trim]
        for period in (7, 8, 9, 31, 32, 33, 64)
        for trim in (0, 1)
    ]
    noise = [words(rng, 150, vocabulary=2) for _ in range(20)]
    return [
        *(make_nested_repeats(rng.randrange(5)) for _ in range(150)),
        fibonacci[-1],
        *boundary_cases,
        *noise,
        ["a"] * 23,
        ["a"] * 24,
    ]


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (1, 3), (10, 5)])
def test_runs_match_brute_force_reference(spark, min_words, min_repeats):
    sequences = make_repetitive_sequences()
    docs = make_documents(
        spark,
        [(doc_id, " ".join(sequence)) for doc_id, sequence in enumerate(sequences)],
    )
    for row in find_runs(docs, min_words=min_words, min_repeats=min_repeats).collect():
        expected_runs = brute_force_periodic_runs(
            sequences[row.doc_id], min_words, min_repeats
        )
        assert (row.runs, row.collapsed) == (
            expected_runs,
            " ".join(remove_repeated_words(sequences[row.doc_id], expected_runs)),
        )


def test_report_includes_most_repetitive_run(spark):
    rng = random.Random(32)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in sequence)
        for sequence in make_repetitive_sequences()
    ]
    texts += [None, "", " \x0b\x0c", "\n é é " * 30, "a b " * 15 + "c d " * 15]
    expected = [
        expected_report_row(doc_id, (text or "").encode().split())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            periodic_run_report(make_documents(spark, list(enumerate(texts)))).collect()
        )
        == expected
    )


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    repetitive_text = " Título\n\nla é" + "\tla é" * 20 + " la\nFin \n"
    rows = [
        (1, repetitive_text),
        (1, repetitive_text),
        (None, "La la " * 12),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "1 AS found", "2 AS runs"
    )
    result = find_runs(docs)
    assert result.columns == [*docs.columns, "collapsed"]
    assert Counter(
        (row.doc_id, tuple(row.runs), row.collapsed, row.found)
        for row in result.collect()
    ) == {
        (1, ((1, 43, 2),), " Título\n\nla é\nFin \n", 1): 2,
        (None, ((0, 24, 2),), "La la ", 1): 1,
        (2, (), None, 1): 1,
        (3, (), "", 1): 1,
        (4, (), " \n", 1): 1,
    }
    assert find_runs(make_documents(spark, [])).collect() == []


def test_scans_long_texts_without_truncation(spark):
    unit = [f"u{i}" for i in range(70_000)]
    rows = [(1, " ".join([*unit * 3, "end", *["x"] * 24])), (2, "y " * 300_000)]
    result = {
        row.doc_id: (row.runs, row.collapsed)
        for row in find_runs(make_documents(spark, rows)).collect()
    }
    assert result[1] == (
        [(0, 210_000, 70_000), (210_001, 24, 1)],
        " ".join([*unit, "end", "x"]),
    )
    assert result[2] == ([(0, 300_000, 1)], "y ")
