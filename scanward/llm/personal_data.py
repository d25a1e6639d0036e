"""Detect personal data (PII) by bootstrapping from well-formed identifiers, using only DataFrame operations.

Emails, IP addresses, card numbers and phone numbers in standard formats are the seeds. Their surrounding words form
context patterns. A pattern is trusted if it mostly matches known values of one kind. Its other matches are then added
to the known values, which may cause more patterns to be trusted. See Agichtein and Gravano,
"Snowball: Extracting Relations from Large Plain-Text Collections" (2000).
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from scanward.arguments import require_between, require_probability
from scanward.llm.expressions import SPANS_SCHEMA, let, null_to_empty, prefix_scan
from scanward.llm.staging import ScratchSpace
from scanward.workspace import materialize

LIKELY_PREFIX = "likely_"
MIN_VALUE_LENGTH = 5


class IdentifierRule(NamedTuple):
    """Rule selecting the leftmost, non-overlapping matches of `pattern` that pass `is_valid`.

    `hint` is a substring of every match, used as a prefilter.
    """

    kind: str | None
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


# Possessive quantifiers and lookbehinds keep Java regex matching linear and avoid stack overflows on very long input.
_OCTET_PATTERN = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
SEED_RULES = (
    IdentifierRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierRule(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^({_OCTET_PATTERN}(\.|$)){{4}}"),
    ),
    IdentifierRule("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    IdentifierRule(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
# Candidate values for bootstrapping: digit groups, and tokens containing a digit, an underscore or an at sign.
CANDIDATE_PATTERN = r"(?<![\w.%+@-])(?:\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+|(?=[A-Za-z.%+-]*+[0-9_@])[\w@])(?:[.%+-]?[\w@])*+"

_CONTEXT_WORD_PATTERN = r"[\p{L}\p{M}]++|[:=]"
_TWO_CONTEXT_WORDS_PATTERN = (
    rf"\A(?:[^\p{{L}}\p{{M}}:=]*+(?:{_CONTEXT_WORD_PATTERN})){{0,2}}"
)
_MENTIONS_SCHEMA = (
    "array<struct<start:int,end:int,kind:string,value:bigint,patterns:array<string>>>"
)


def find_personal_data(
    docs: DataFrame,
    *,
    iterations: int = 3,
    min_confidence: float = 0.6,
    min_support: int = 3,
    shortest_value: int = MIN_VALUE_LENGTH,
) -> DataFrame:
    """Return one row (doc_id, spans) for each row of `docs` (doc_id, text).

    A span is (kind, start, end) in code points, with an exclusive end. Seeds come first, sorted by kind in `SEED_RULES`
    order and then by start. Discovered values follow in the same order, with kinds such as `likely_phone`, and never
    overlap a seed. A pattern is trusted for a kind if it matches at least `min_support` distinct known values of that
    kind, and their total confidence divided by (its distinct value count + 1) is at least `min_confidence`. Duplicate
    documents therefore add no evidence. Patterns and values are scored alternately for `iterations` rounds or until
    convergence. A discovered value is tagged wherever it occurs, so it must have at least `shortest_value` characters;
    pass 1 to disable this check.

    Texts are never truncated. Null and empty texts have no spans. Rows with null or duplicate ids each get their own
    result. Other columns are ignored, and empty input returns an empty result.
    """
    require_between("iterations", iterations, 0)
    require_between("min_support", min_support, 1)
    require_between("shortest_value", shortest_value, 1)
    require_probability("min_confidence", min_confidence)
    with ScratchSpace(docs.sparkSession) as scratch:
        row_id = monotonically_increasing_id().alias("row")
        rows = scratch.table(
            docs.select(
                row_id,
                "doc_id",
                _extract_mentions("text", shortest_value).alias("mentions"),
            )
        )
        mentions = rows.select("row", inline("mentions"))
        discovered = _bootstrap(
            mentions, iterations, min_confidence, min_support, scratch
        )
        kind_rank = array_position(lit([rule.kind for rule in SEED_RULES]), col("kind"))
        span = struct(
            kind_rank, "start", "end", concat(lit(LIKELY_PREFIX), "kind").alias("kind")
        )
        new_spans = (
            mentions.filter("kind IS NULL")
            .drop("kind")
            .join(discovered, "value")
            .groupBy("row")
            .agg(sort_array(collect_list(span)).alias("added"))
        )
        seed_spans = [
            _to_spans(_filter_by_kind(col("mentions"), rule.kind))
            for rule in SEED_RULES
        ]
        spans = concat(
            *seed_spans, coalesce(_to_spans(col("added")), array().cast(SPANS_SCHEMA))
        )
        return materialize(
            rows.join(scratch.side(new_spans), "row", "left").select(
                "doc_id", spans.alias("spans")
            )
        )


def _bootstrap(
    mentions: DataFrame,
    iterations: int,
    min_confidence: float,
    min_support: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (value, kind, confidence) for the values discovered by trusted patterns."""
    edges = scratch.table(
        mentions.select(explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.min("kind").alias("seed_kind"))
    )
    # A pattern can only discover new values if it matches more than `min_support` values.
    eligible_patterns = (
        edges.groupBy("pattern")
        .agg(count("*").alias("degree"))
        .filter(col("degree") > min_support)
    )
    edges = scratch.table(edges.join(scratch.side(eligible_patterns), "pattern"))
    candidate_edges = edges.filter("seed_kind IS NULL")
    # Store confidences as decimals so their sums do not depend on row order.
    seed_edges = edges.filter("seed_kind IS NOT NULL").selectExpr(
        "pattern",
        "degree",
        "value",
        "seed_kind AS kind",
        "CAST(1 AS decimal(12, 9)) AS confidence",
    )
    discovered = seed_edges.select("value", "kind", "confidence").limit(0)
    state = (0, None)
    for _ in range(iterations):
        trusted_patterns = (
            seed_edges.unionByName(
                candidate_edges.join(discovered, "value").drop("seed_kind")
            )
            .groupBy("pattern", "degree", "kind")
            .agg(
                (F.sum("confidence").cast("double") / (col("degree") + 1)).alias(
                    "trust"
                ),
                count("*").alias("support"),
            )
            .filter((col("trust") >= min_confidence) & (col("support") >= min_support))
        )
        error_probability = exp(F.sum(log1p(-col("trust")).cast("decimal(18, 12)")))
        discovered = scratch.side(
            candidate_edges.join(
                scratch.table(trusted_patterns.select("pattern", "kind", "trust")),
                "pattern",
            )
            .groupBy("value", "kind")
            .agg((1 - error_probability).cast("decimal(12, 9)").alias("confidence"))
            .groupBy("value")
            .agg(F.max(struct("confidence", "kind")).alias("best"))
            .select("value", "best.*")
        )
        previous_state = state
        state = tuple(discovered.agg(count("*"), F.sum("confidence")).first())
        if state == previous_state:
            break
    return discovered


def _extract_mentions(text_col: str, shortest_value: int) -> Column:
    """Extract seeds and the candidates that overlap no seed, sorted by start. Candidates have a null kind."""

    def drop_overlaps(mentions: Column) -> Column:
        seeds = transform(
            mentions, lambda mention: when(mention.kind.isNotNull(), mention)
        )
        seed_bounds = arrays_zip(
            prefix_scan(seeds.end, greatest).alias("last_end"),
            reverse(prefix_scan(reverse(seeds.start), least)).alias("next_start"),
        )

        def null_if_overlapping(mention: Column, bounds: Column) -> Column:
            overlaps = (bounds.last_end > mention.start) | (
                bounds.next_start < mention.end
            )
            return when(mention.kind.isNull() & overlaps, None).otherwise(mention)

        return F.filter(
            zip_with(mentions, seed_bounds, null_if_overlapping),
            lambda mention: mention.isNotNull(),
        )

    candidate_rule = IdentifierRule(
        None, "", CANDIDATE_PATTERN, lambda value: length(value) >= shortest_value
    )
    matches = sort_array(
        concat(
            *[
                _find_matches(null_to_empty(text_col), rule)
                for rule in (*SEED_RULES, candidate_rule)
            ]
        )
    )
    return when(col(text_col).rlike("[0-9@_]"), let(matches, drop_overlaps)).otherwise(
        array().cast(_MENTIONS_SCHEMA)
    )


def _find_matches(text: Column, rule: IdentifierRule) -> Column:
    """Return a mention for each valid match of `rule` in `text`.

    Spark does not expose match offsets, so they are computed from the cumulative lengths of the matches and gaps.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            return when(
                rule.is_valid(values[i]),
                struct(
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    lit(rule.kind).cast("string").alias("kind"),
                    xxhash64(values[i]).alias("value"),
                    _context_patterns(gaps[i], gaps[i + 1]).alias("patterns"),
                ),
            )

        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return F.filter(
            transform(ends, build_mention), lambda mention: mention.isNotNull()
        )

    def locate_if_any_valid(values: Column) -> Column:
        gaps = split(text, rule.pattern)
        return when(
            exists(values, rule.is_valid),
            let(gaps, lambda bound_gaps: locate_matches(values, bound_gaps)),
        )

    values = regexp_extract_all(text, lit(rule.pattern), 0)
    return coalesce(
        when(text.contains(rule.hint), let(values, locate_if_any_valid)),
        array().cast(_MENTIONS_SCHEMA),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a value's context patterns, where available: two words before, one on each side, and two after."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(_CONTEXT_WORD_PATTERN), 0)

    def take_two_words(context: Column) -> Column:
        return regexp_extract(context, _TWO_CONTEXT_WORDS_PATTERN, 0)

    def build_patterns(sides: Column) -> Column:
        (left, far_left), (right, far_right) = [
            (get(sides[side], 0), get(sides[side], 1)) for side in (0, 1)
        ]
        placeholder, space = lit("_"), lit(" ")
        trigrams = [
            (far_left, left, placeholder),
            (left, placeholder, right),
            (placeholder, right, far_right),
        ]
        patterns = array(
            *[
                concat(first, space, second, space, third)
                for first, second, third in trigrams
            ]
        )
        return F.filter(patterns, lambda pattern: pattern.isNotNull())

    reversed_left_words = reverse(tokenize(reverse(take_two_words(reverse(before)))))
    return let(
        array(reversed_left_words, tokenize(take_two_words(after))), build_patterns
    )


def _filter_by_kind(mentions: Column, kind: str) -> Column:
    return F.filter(mentions, lambda mention: mention.kind == kind)


def _to_spans(mentions: Column) -> Column:
    return transform(
        mentions,
        lambda mention: struct(
            *[mention[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
