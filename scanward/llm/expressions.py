"""Column expressions over words, shingles and spans. All of them run in the JVM."""

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it at every use in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def shingles(word_hashes: Column, width: int) -> Column:
    """Hash each `width`-word shingle to 64 bits, in text order. Shorter input yields one shingle, empty input none."""
    return let(
        shingles_at_each_word(word_hashes, width),
        lambda hashes: drop_partial_shingles(hashes, width),
    )


def shingles_at_each_word(word_hashes: Column, width: int) -> Column:
    """XOR each word hash with up to `width - 1` following hashes, each shifted left by its offset."""

    def hash_shingle(words: Column, first: Column, i: Column) -> Column:
        following = [
            shiftleft(coalesce(get(words, i + offset), lit(0)), offset)
            for offset in range(1, width)
        ]
        return functools.reduce(
            lambda acc, word: acc.bitwiseXOR(word), following, first
        )

    return let(
        word_hashes,
        lambda words: transform(words, lambda first, i: hash_shingle(words, first, i)),
    )


def drop_partial_shingles(shingle_hashes: Column, width: int) -> Column:
    """Drop the incomplete trailing shingles from `shingles_at_each_word` output, always keeping the first shingle."""
    return F.slice(
        shingle_hashes, 1, greatest(size(shingle_hashes) - (width - 1), lit(1))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes. Appending to an array would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def spans_as_text(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. Overlapping spans merge into one marker with the first span's kind."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced_chars = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(sliced_chars, "")).otherwise("")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            marker = concat(lit("["), span.kind, lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), marker)
            )

        return concat_ws(
            "",
            transform(sorted_spans, render_span),
            slice_text(element_at(max_ends, -1), size(chars)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        inputs = struct(
            split(text, "").alias("characters"),
            prefix_scan(sorted_spans.end, greatest).alias("covered"),
        )
        return let(
            inputs,
            lambda bound: build_redacted_text(
                bound.characters, sorted_spans, bound.covered
            ),
        )

    by_start = transform(
        spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return when(size(spans) > 0, let(sort_array(by_start), redact_sorted)).otherwise(
        text
    )
