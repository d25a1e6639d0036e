"""Tests for secret scanning. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scanward.llm import secret_scan
from scanward.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    CHARACTER_CLASSES,
    find_secrets,
    window_entropies,
)
from tests.llm.corpus import make_documents, with_conflicting_columns

# Reference patterns for known secret formats: (regex, group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def known_formats(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts: list, **options) -> list[list[tuple]]:
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts])
    ).selectExpr("*", "1 AS spans")
    return [
        list(map(tuple, row.spans)) for row in find_secrets(docs, **options).collect()
    ]


@given(st.text("abcd", max_size=40), st.integers(1, 9))
def test_incremental_entropy_matches_brute_force_reference(text, window_size):
    window_counts = [
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in counts.values()
        )
        for counts in window_counts
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


def test_known_format_spans_match_reference_patterns(spark):
    rng = random.Random(15)
    fragments = [
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "ſecret",
        " = ",
        ":",
        '"',
        "'",
        "short",
        "long-enough.1",
        "AKIA",
        "MADEUP",
    ]
    fragments += ["AKIAMADEUP000000", "00ff" * 4, "1e" * 16, " ", "\n", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1_500)]
    texts += [
        None,
        "",
        "",
        "x" * 300_000 + " token=at-the-very-end",
        "token=12345678 " * 20_000,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, texts), strict=True):
        assert [span for span in spans if span[0] in SECRET_PATTERNS] == known_formats(
            text or ""
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_full_span_of_random_keys_in_unknown_formats(spark, alphabet):
    rng = random.Random(16)
    spans_per_doc = collect_secret_spans(
        spark, [f"é: {''.join(rng.choices(alphabet, k=40))}." for _ in range(300)]
    )
    assert sum(
        [span[1:] for span in spans] == [(3, 43)] for spans in spans_per_doc
    ) >= 0.95 * len(spans_per_doc)


def test_ignores_non_secrets_and_supports_custom_allowlist(spark):
    non_secrets = [
        "123e4567-e89b-42d3-a456-9f8c14174bd0",
        "thequickbrownfoxjumpsoverthelazydog",
        "/usr/share/doc/libjpeg8-turbo/CHANGELOG_v2",
        "getQuickBrownFoxJumpingOverLazyDogById",
        "Zq8EXAMPLEx7Lm2Vb9Tr4Kw1Hs6",
        "aaaaaaaaaaB1aaaaaaaaaaB1aaaaaaaaaa",
    ]
    public_key = "pk_Zq8x7Lm2Vb9Tr4Kw1Hs6Jd3"
    assert collect_secret_spans(spark, [*non_secrets, public_key]) == [[]] * len(
        non_secrets
    ) + [[("entropy_base64", 0, len(public_key))]]
    assert collect_secret_spans(
        spark, [public_key], allow_list=[*ALLOWLIST_PATTERNS, "pk_.*"]
    ) == [[]]
    assert collect_secret_spans(spark, []) == []


def test_entropy_spans_match_brute_force_reference(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    def find_expected_spans(text: str) -> list[tuple]:
        spans = known_formats(text)
        for kind, characters, window_size, min_entropy in CHARACTER_CLASSES:
            for match in re.finditer(f"[{characters}]+", text):
                is_high_entropy = any(
                    entropy(match[0][i : i + window_size]) >= min_entropy
                    for i in range(len(match[0]) - window_size + 1)
                )
                if is_high_entropy and not any(
                    start <= match.start() and match.end() <= end
                    for _, start, end in spans
                ):
                    spans.append((kind, *match.span()))
        return sorted(spans, key=lambda span: span[1])

    rng = random.Random(21)
    alphabets = [
        string.ascii_letters + "+/",
        string.ascii_uppercase,
        string.hexdigits,
        "ab ",
    ]
    texts = [
        "".join(
            "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
            for _ in range(5)
        )
        for _ in range(300)
    ]
    for row in find_secrets(
        make_documents(spark, list(enumerate(texts))), allow_list=()
    ).collect():
        assert row.spans == find_expected_spans(row.text)


def test_only_texts_with_candidates_are_sent_to_python_workers(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "map_texts", lambda text_col, *_: text_col)
    rng = random.Random(22)
    separators = [" ", "\n", "\r\n", " ", "\x00", ".", "é", "😀", "😀" * 25]

    def make_random_word() -> str:
        return "".join(
            rng.choices("aZ09+/_-", k=rng.choice([0, 1, 5, 12, 18, 19, 19, 20]))
        )

    texts = [
        rng.choice(separators).join(make_random_word() for _ in range(rng.randrange(9)))
        for _ in range(2_000)
    ]
    texts += [
        "The secret of a good Password: keep it long.",
        "A token of thanks. Signed: everybody",
        "n  = 12345678",
    ]
    texts += ["short words " * 100_000 + suffix for suffix in ("", "x" * 20)]
    udf_inputs = [
        row.spans
        for row in find_secrets(make_documents(spark, list(enumerate(texts)))).collect()
    ]
    assert udf_inputs == [
        text if re.search("[A-Za-z0-9+/_-]{20}", text) else None for text in texts
    ]


def test_prefilter_skips_exactly_texts_without_candidates_or_assignment_operators(
    spark,
):
    rng = random.Random(23)
    fragments = [
        "Token",
        "api_key",
        ":",
        "=",
        " ",
        "  ",
        '"',
        "'",
        ".",
        "\n",
        "\r\n",
        "\x00",
        "é",
        "😀",
    ]
    fragments += ["a", "Z9+", "/_-", "1234567", "x" * 12, "y" * 19]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    texts += [f"{'x' * 10}{chr(code_point)}{'x' * 9}" for code_point in range(400)]
    texts += [
        "note: a = b, " * 50_000 + suffix
        for suffix in ("", "x" * 19, "x" * 20, "token=12345678")
    ]
    docs = make_documents(spark, list(enumerate([*texts, "=" * 100_000, "", None])))
    has_candidate_or_operator = docs.text.rlike(
        secret_scan._CANDIDATE_PATTERN
    ) | docs.text.rlike(secret_scan._ASSIGNMENT_OPERATOR_PATTERN)
    match_flags = (
        docs.select(
            docs.text.rlike(secret_scan._NO_CANDIDATES_PATTERN),
            has_candidate_or_operator,
        )
        .distinct()
        .collect()
    )
    assert set(match_flags) == {(True, False), (False, True), (None, None)}


def test_detects_assignments_regardless_of_spacing_and_quoting(spark):
    texts = [
        f"😀 {name}{quote}{' ' * spaces_before}{operator}{' ' * spaces_after}{quote}{value}"
        for name in ("PASSWD", "api_Key")
        for quote in ("", "'", '"')
        for spaces_before in (0, 1, 2, 3, 500)
        for operator in ":="
        for spaces_after in (0, 1, 500)
        for value in ("made.up", "made.up1", "=made.up")
    ]
    assert collect_secret_spans(spark, texts) == list(map(known_formats, texts))


def test_preserves_null_empty_duplicate_and_malformed_rows(spark):
    # Synthetic corruption: invalid UTF-8 bytes immediately precede a key name.
    rows = [
        (None, b"token=made.up1"),
        (1, None),
        (2, b""),
        *[(3, b"\xff\xc3token=made.up1")] * 2,
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    result = find_secrets(docs).select("doc_id", "spans").collect()
    assert result == [
        (None, [("assign", 0, 14)]),
        (1, []),
        (2, []),
        *[(3, [("assign", 2, 16)])] * 2,
    ]
