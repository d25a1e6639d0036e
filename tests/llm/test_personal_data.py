"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, inline

from scanward.llm.expressions import SPANS_SCHEMA, redact_spans
from scanward.llm.personal_data import find_personal_data
from tests.llm.corpus import make_documents, with_conflicting_columns


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Reference regexes (with backtracking) and validators for the standard PII formats.
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_seed_spans_match_reference_patterns(spark):
    rng = random.Random(14)
    fragments = [
        "a@b.test",
        "x_y",
        "@",
        "10.0.0.1",
        "256.1.1.1",
        "0001.02.3.255",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
    ]
    fragments += [
        "+1 (202) 555-0100",
        "+12",
        "7",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "é",
        "😀",
        "word",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1_500)
    ]
    rows += [
        (None, "a@b.test"),
        (1, "a@b.c_d@e.f"),
        (1, "a@b.c_d@e.f"),
        (2, None),
        (3, ""),
    ]
    result = find_personal_data(
        with_conflicting_columns(make_documents(spark, rows)), iterations=0
    ).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans))) for row in result
    ) == Counter((i, find_seed_spans(text)) for i, text in rows)


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "😀 a@b.test 1.2.3.4 " * 10_000,
    ]
    result = (
        find_personal_data(make_documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in result] == [0, 0, 0, 1, 20_000]
    assert tuple(map(tuple, result[-1].spans)) == find_seed_spans(texts[-1])


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    texts = [f"Call me at +1 202 555 01{number:02}" for number in range(40)]
    local_numbers = [f"(202) 555-019{number}" for number in range(8)]
    texts += [f"call me at {number}" for number in local_numbers] + [
        f"The night line is {number}." for number in local_numbers
    ]
    texts += [
        "night line is 555-0142x7",
        "Somewhere else, (202) 555-0190 stands alone.",
    ]
    # Patterns must not be learned from duplicates of a single seed or from low-precision contexts.
    texts += ["write to ann@example.org"] * 20 + ["write to agent_007"]
    texts += [f"see also 10.0.0.{number}" for number in range(4)] + [
        f"see also ISO-900{number}" for number in range(6)
    ]
    docs = make_documents(spark, list(enumerate(texts)))

    def count_discovered_values(iterations: int) -> Counter:
        spans = (
            find_personal_data(docs, iterations=iterations)
            .select("doc_id", inline("spans"))
            .filter("kind LIKE 'likely%'")
        )
        return Counter(
            (row.kind, texts[row.doc_id][row.start : row.end])
            for row in spans.collect()
        )

    first_iteration_counts = Counter(
        ("likely_phone", number)
        for number in [*local_numbers, *local_numbers, local_numbers[0]]
    )
    assert count_discovered_values(1) == first_iteration_counts
    assert count_discovered_values(3) == first_iteration_counts + Counter(
        [("likely_phone", "555-0142x7")]
    )


def test_patterns_match_whole_words_at_any_distance_and_respect_min_value_length(spark):
    long_word, gap = "n" + "e" * 80, "." * 200
    texts = [f"on {long_word} {gap} +1 202 555 01{number:02}" for number in range(20)]
    texts += [f"on {long_word} 112", f"on x{long_word} 555-0142"]
    result = find_personal_data(
        make_documents(spark, list(enumerate(texts))), shortest_value=1
    ).filter("doc_id >= 20")
    assert sorted(result.collect()) == [(20, [("likely_phone", 85, 88)]), (21, [])]


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    rows = [
        ("😀 abcdefg hi", [("b", 4, 8), ("a", 2, 5), ("c", 10, 12), ("d", 3, 4)]),
        ("plain", []),
        (None, []),
        ("xy", [("a", 0, 1)]),
    ]
    redacted = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}").select(
        redact_spans(col("text"), col("spans"))
    )
    assert [row[0] for row in redacted.collect()] == [
        "😀 [a]g [c]",
        "plain",
        None,
        "[a]y",
    ]


def test_empty_input_returns_no_personal_data(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
