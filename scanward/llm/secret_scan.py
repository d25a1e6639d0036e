"""Secret detection: regex matching for known credential formats and entropy checks for other random-looking strings."""

import bisect
import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scanward.llm.expressions import SPANS_SCHEMA
from scanward.llm.sequences import decode_texts, map_texts


class SecretFormat(NamedTuple):
    """A regex rule that reports the full match if capture group `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


class CharacterClass(NamedTuple):
    """A rule that flags a run of `characters` if any `window` of them has at least `bits` of entropy per character."""

    kind: str
    characters: str
    window: int
    bits: float


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_KEY_NAMES = "password|passwd|secret|token|api_?key"
FORMATS = (
    SecretFormat(
        "assign",
        rf"""(?i:({_KEY_NAMES}))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretFormat("hex", "[0-9a-f]{32,}", 0, 32),
)
# Largest alphabet first. 90% of random strings that are exactly one window long reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.8),
    CharacterClass("entropy_base36", "A-Z0-9", 20, 3.6),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.2),
)
# Candidates that fully match one of these patterns are ignored, regardless of their entropy.
ALLOWLIST_PATTERNS = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"[/_-]*+(([A-Z]?[a-z]++|[A-Z]++)?[0-9]*+([/_+-]++|$))++",  # words, numbers, paths and slugs
    r"[a-z]*+([A-Z]{1,4}[a-z]{2,}+|By|To|Of|In|Id|[/_-])++[0-9]{0,4}",  # camelCase names
    r"(?i).*(example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*",  # placeholders and sequential characters
)

_CANDIDATE_CHARACTER = "[A-Za-z0-9+/_-]"
_CANDIDATE_PATTERN = f"{_CANDIDATE_CHARACTER}{{20,}}"
# Java regex: repeatedly skip to the last non-candidate character among the next 20. If 20 characters remain when
# skipping stops, they must start a candidate. This is much cheaper than attempting a match at every position.
_CANDIDATE_PREFIX_PATTERN = rf"(?s)\A(?:.{{1,20}}(?<!{_CANDIDATE_CHARACTER}))*+.{{20}}"
# Java regex: match the operator of an `assign` secret, which is much rarer than the first letters of the key names.
_ASSIGNMENT_OPERATOR_PATTERN = (
    "[:=](?<![:=].)"  # the first of any consecutive operators,
    """(?= *+["']?[A-Za-z0-9+/_.=-]{8})"""  # followed by a value of at least the minimum length,
    f"""(?<=(?:(?i:{_KEY_NAMES})["']? ?| {{2}}).)"""  # preceded by a key name, or by spaces that may follow one
)
# Enumerate the characters: Java checks these with a single table lookup, but tests ranges sequentially.
_SEPARATOR_PATTERN = f"[^{string.ascii_letters}{string.digits}:=+/_-]"
_SHORT_RUN_PATTERN = f"{_CANDIDATE_CHARACTER}{{0,19}}+"
# Java regex: match a text with neither a candidate nor a secret assignment, ruling out both in a single pass.
_NO_CANDIDATES_PATTERN = (
    rf"\A(?:[^:=]{{0,19}}{_SEPARATOR_PATTERN}"  # skip to the last separator within 20 characters, crossing no operator,
    f"|{_SHORT_RUN_PATTERN}(?!{_ASSIGNMENT_OPERATOR_PATTERN})[:=])*+"  # or past an operator that assigns no secret,
    rf"{_SHORT_RUN_PATTERN}\z"  # until the end of the text
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOWLIST_PATTERNS
) -> DataFrame:
    """Add a `spans` column of detected secrets to `docs` (text), replacing any column with that name.

    Each span is (kind, start, end) in code points, with an exclusive end. Spans are sorted by start, then by kind in
    `FORMATS` order. Matches of `FORMATS` are always reported. A high-entropy run is reported unless it is contained
    in such a match or its candidate string fully matches one of the Python regexes in `allow_list`. Null and empty
    texts have no spans, and texts are never truncated. Rows are processed independently, so there is no shuffle,
    duplicate rows are preserved and empty input produces empty output.
    """
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                _find_secret_spans(text, allow_patterns) if text else []
                for text in decode_texts(texts)
            ],
            _SPANS_ARROW_TYPE,
        )

    # Prefilter in the JVM: most texts contain no potential secret and are never sent to Python.
    text = col("text")
    has_candidate_or_key_name = text.rlike(_CANDIDATE_PREFIX_PATTERN) | text.rlike(
        f"(?i){_KEY_NAMES}"
    )
    needs_scan = text.contains("AKIA") | (
        ~text.rlike(_NO_CANDIDATES_PATTERN) & has_candidate_or_key_name
    )
    return docs.withColumn(
        "spans", map_texts(when(needs_scan, text), scan_texts, SPANS_SCHEMA)
    )


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of `window_size` characters, in constant time per step."""
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts = Counter(text[: window_size - 1])
    term_sum = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :]):
        counts[incoming] += 1
        term_sum += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield math.log2(window_size) - term_sum / window_size
        counts[outgoing] -= 1
        term_sum += terms[counts[outgoing]] - terms[counts[outgoing] + 1]


def _find_secret_spans(text: str, allow_patterns: list[re.Pattern]) -> list[Span]:
    spans = [
        Span(secret_format.kind, *match.span())
        for secret_format in FORMATS
        for match in re.finditer(secret_format.pattern, text, re.ASCII)
        if len(match[secret_format.group]) >= secret_format.shortest
    ]
    candidates = [
        match
        for match in re.finditer(_CANDIDATE_PATTERN, text)
        if not any(rule.fullmatch(match[0]) for rule in allow_patterns)
    ]
    for char_class in CHARACTER_CLASSES:
        spans += _drop_contained_spans(
            spans,
            [
                span
                for match in candidates
                for span in _find_high_entropy_spans(match, char_class)
            ],
        )
    return sorted(spans, key=lambda span: span.start)


def _find_high_entropy_spans(
    candidate: re.Match, char_class: CharacterClass
) -> Iterator[Span]:
    for run in re.finditer(
        f"[{char_class.characters}]{{{char_class.window},}}", candidate[0]
    ):
        if any(
            entropy >= char_class.bits
            for entropy in window_entropies(run[0], char_class.window)
        ):
            yield Span(
                char_class.kind,
                candidate.start() + run.start(),
                candidate.start() + run.end(),
            )


def _drop_contained_spans(
    existing_spans: list[Span], new_spans: list[Span]
) -> list[Span]:
    existing_spans = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in existing_spans]
    max_ends = [0, *itertools.accumulate((span.end for span in existing_spans), max)]
    return [
        span
        for span in new_spans
        if span.end > max_ends[bisect.bisect_right(starts, span.start)]
    ]
