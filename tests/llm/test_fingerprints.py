import itertools
import random

from scanward.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    phrase_signatures,
)
from tests.llm.corpus import make_documents, with_conflicting_columns, words


def name_of(symbol: int, number: int) -> int:
    value = (symbol + (number + 1) * 0x9E3779B97F4A7C15) % 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def parsed_one_symbol_at_a_time(text: str) -> list[list[tuple[int, int]]]:
    """Return each level's phrases as (signature, start) pairs, using a non-vectorized reference parser."""
    phrases, levels = [
        (ord(character), start) for start, character in enumerate(text)
    ], []
    while len(phrases) > 1 or not levels:
        runs = [
            list(run) for _, run in itertools.groupby(phrases, lambda phrase: phrase[0])
        ]
        symbols = labels = [name_of(run[0][0], len(run)) for run in runs]
        for _ in range(4):
            bits = [
                0,
                *(
                    ((a ^ b) & -(a ^ b)).bit_length() - 1
                    for a, b in itertools.pairwise(labels)
                ),
            ]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        local_maxima = [
            i
            for i in range(2, len(labels) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        phrases = [
            (
                sum(map(name_of, symbols[start:end], itertools.count())) % 2**64,
                runs[start][0][1],
            )
            for start, end in itertools.pairwise([0, *local_maxima, len(labels)])
        ]
        levels.append(phrases)
    return levels


def test_phrase_signatures_and_similarity_match_reference_parser(spark):
    rng = random.Random(10)
    texts = [
        " ".join(words(rng, 300)) + "é😀" + "a" * rng.randrange(9) for _ in range(10)
    ]
    texts += [text[: len(text) // 2] + " ".join(words(rng, 150)) for text in texts]
    reference_parses = list(map(parsed_one_symbol_at_a_time, texts))
    actual = phrase_signatures(
        make_documents(spark, list(enumerate(texts))), level=3
    ).collect()
    assert [(row.signature % 2**64, row.start) for row in sorted(actual)] == [
        p for levels in reference_parses for p in levels[2]
    ]

    signature_sets = [
        {signature for level in levels[1:] for signature, _ in level}
        for levels in reference_parses
    ]
    exact = [
        len(left & right) / len(left | right)
        for left, right in zip(signature_sets, signature_sets[10:])
    ]
    pairs = spark.createDataFrame(
        list(zip(texts, texts[10:])), "first string, second string"
    )
    fingerprints_df = pairs.withColumns(
        {column: fingerprint(column) for column in pairs.columns}
    )
    estimated = fingerprints_df.select(estimate_similarity("first", "second")).collect()
    assert (
        sum(abs(row[0] - jaccard) for row, jaccard in zip(estimated, exact))
        / len(exact)
        < 0.08
    )


def test_interior_phrases_are_shift_invariant(spark):
    rng = random.Random(11)
    passage = (
        " ".join(words(rng, 400))
        + "é😀"
        + "a" * 50
        + "ab" * 50
        + "".join(rng.choices("acgt", k=2_000))
    )
    texts = [
        "".join(rng.choices("xyz 😀", k=offset)) + passage + "!" * offset
        for offset in range(12)
    ]
    phrases = phrase_signatures(
        make_documents(spark, [*enumerate(texts), (20, ""), (21, None), (22, "x")]),
        level=3,
    ).collect()
    interior_phrases = []
    for offset, text in enumerate(texts):
        doc_phrases = [row for row in phrases if row.doc_id == offset]
        assert [0, *[row.end for row in doc_phrases]] == [
            *[row.start for row in doc_phrases],
            len(text),
        ]
        interior_phrases.append(
            [
                (row.start - offset, row.signature)
                for row in doc_phrases
                if 300 < row.start - offset < len(passage) - 300
            ]
        )
    assert len(interior_phrases[0]) > 50 and all(
        actual == interior_phrases[0] for actual in interior_phrases
    )
    assert [row[:3] for row in phrases if row.doc_id >= 20] == [(22, 0, 1)]

    phrase_by_signature = {}
    for row in phrases[:-1]:
        phrase = texts[row.doc_id][row.start : row.end]
        assert phrase_by_signature.setdefault(row.signature, phrase) == phrase


def test_fingerprints_are_unique_per_text_and_independent_of_adjacent_rows(spark):
    rng = random.Random(12)
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in itertools.product("ab", repeat=length)
    ]
    texts += [
        None,
        "\0",
        "a" * 300_000,
        "a" * 300_001,
        "ab" * 100_000,
        " ".join(words(rng, 60_000)),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [(None, text) for text in texts + rng.sample(texts, len(texts))]
        )
    )
    actual = {
        (text or "", value)
        for text, value in docs.select("text", fingerprint("text")).collect()
    }
    assert len(actual) == len({value for _, value in actual}) == len(texts) - 1


def test_estimated_similarity_tracks_text_overlap(spark):
    rng = random.Random(13)
    text_a, text_b, text_c = (
        " ".join(words(rng, 500, vocabulary=10**9)) for _ in range(3)
    )
    base = text_a + text_b
    pairs = [
        (base, base),
        (base, text_b + text_a),
        (base, text_a + text_c),
        (base, text_c),
        (base, ""),
        (None, ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    identical, reordered, half_overlap, unrelated, one_empty, both_empty = (
        row[0] for row in df.select(estimate_similarity("a", "b")).collect()
    )
    assert (
        identical == both_empty == 1
        and reordered > 0.9
        and 0.2 < half_overlap < 0.5
        and unrelated < 0.05
        and one_empty == 0
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []
    assert phrase_signatures(make_documents(spark, [])).collect() == []
