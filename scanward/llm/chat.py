r"""Format conversations as training text with a loss mask, using only native Spark expressions.

A block is `<|im_start|>role\ntext<|im_end|>\n`. Consecutive turns with the same role share a block, separated by
`<|im_sep|>`. Roles and texts are escaped by inserting a backslash after each `<` that is followed by `|` or `\`, so
turn content cannot inject a control token and every turn round-trips exactly.
"""

import operator
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    min_by,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from scanward.arguments import require_between
from scanward.llm.expressions import let, null_to_empty, prefix_scan
from scanward.llm.staging import broadcast_if_small
from scanward.operators.ordering import scan_in_order
from scanward.workspace import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Added to each turn's character count to bound the number of turns in a part.
TURN_OVERHEAD_CHARS = 256

_SLICING_CHARS = 64
_NEWLINE_IN_ROLE = r"<\n"


def format_conversations(
    turns: DataFrame, *, loss_role: str = "assistant", part_chars: int = 2**20
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) into rows (conv_id, part, is_whole, open_role, formatted, loss_spans).

    `loss_spans` holds (start, end) code point offsets into `formatted`, one for the text of each `loss_role` turn.
    A conversation produces one row, with `is_whole` true, unless it exceeds `part_chars`. In that case the same text is
    split at turn boundaries into parts of about that size; a turn is never split, however long. `part` is increasing
    but may have gaps. `open_role` is the role of the block left open by the previous part, or null in the first part.

    Turns are ordered by `turn` with nulls last, then by role and text. A null role or text is treated as empty, rows
    with a null `conv_id` form one conversation, and duplicate rows are kept as repeated turns. Other columns are
    ignored, and empty input returns an empty result.
    """
    require_between("part_chars", part_chars, 1)
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turns = turns.select("conv_id", sort_key.alias("turn"))
    chars = length("turn.role").cast("long") + length("turn.text") + TURN_OVERHEAD_CHARS
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(chars).alias("chars")
    )
    oversized_ids = materialize(
        sizes.filter(col("chars") > part_chars).select("long_id")
    )
    if oversized_ids.isEmpty():
        return _format_parts(_collect_whole_conversations(turns), loss_role)

    oversized_ids = broadcast_if_small(oversized_ids)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    role_prefix, text_prefix = (
        left(f"turn.{field}", lit(_SLICING_CHARS)) for field in ("role", "text")
    )
    with_totals = scan_in_order(
        turns.join(oversized_ids, join_cond, "left_semi"),
        group=["conv_id"],
        order=["turn"],
        cut_by=[
            "turn.unnumbered",
            "turn.turn",
            role_prefix,
            when(length("turn.role") < _SLICING_CHARS, text_prefix),
        ],
        running={"so_far": chars},
        totals={"total": chars},
        previous={"role_before": col("turn.role")},
    )
    parts = with_totals.groupBy(
        "conv_id", floor((col("so_far") - chars) / part_chars).alias("part")
    ).agg(
        collect_list("turn").alias("turns"),
        min_by("role_before", "so_far").alias("open_role"),
        bool_or(col("so_far") == col("total")).alias("is_last"),
    )
    return _format_parts(
        _collect_whole_conversations(
            turns.join(oversized_ids, join_cond, "left_anti")
        ).unionByName(parts),
        loss_role,
    )


def parse_turns(
    formatted: Column | str, open_role: Column | str | None = None
) -> Column:
    """Parse a formatted conversation, or one part given its `open_role`, into an array of (role, text)."""
    if open_role is not None:
        turns = parse_turns(concat(null_to_empty(_role_header(open_role)), formatted))
        return F.filter(turns, lambda turn, i: (i > 0) | isnull(open_role))

    def parse_block(block: Column) -> Column:
        return let(
            split(substr(block, lit(len(START) + 1)), "\n", 2),
            lambda fields: transform(
                split(fields[1], re.escape(SEPARATOR)),
                lambda text: struct(
                    _unescape_role(fields[0]).alias("role"),
                    _unescape_text(text).alias("text"),
                ),
            ),
        )

    return flatten(
        transform(array_remove(split(formatted, re.escape(END)), ""), parse_block)
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: _unescape_text(
            substr(formatted, span.start + 1, span.end - span.start)
        ),
    )


def _collect_whole_conversations(turns: DataFrame) -> DataFrame:
    collected = turns.groupBy("conv_id").agg(collect_list("turn").alias("turns"))
    return collected.selectExpr(
        "*", "0L AS part", "string(NULL) AS open_role", "true AS is_last"
    )


def _format_parts(parts: DataFrame, loss_role: str) -> DataFrame:
    rendered = let(
        _build_turn_segments(_merge_adjacent_turns(sort_array("turns"))),
        lambda segments: _render_segments(segments, loss_role),
    )
    is_whole = (isnull("open_role") & col("is_last")).alias("is_whole")
    return parts.select(
        "conv_id", "part", is_whole, "open_role", inline(array(rendered))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (role, texts) blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = get(blocks, size(blocks) - 1)
        merged_block = last.withField("texts", array_append(last.texts, turn.text))
        new_block = struct(turn.role.alias("role"), array(turn.text).alias("texts"))
        return when(
            last.role == turn.role,
            array_append(F.slice(blocks, 1, size(blocks) - 1), merged_block),
        ).otherwise(array_append(blocks, new_block))

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _build_turn_segments(blocks: Column) -> Column:
    """Build one segment per turn: its role, the control tokens that precede its text, and the escaped text."""

    def build_block_segments(block: Column, block_index: Column) -> Column:
        prefix = (
            when((block_index == 0) & isnull("open_role"), _role_header(block.role))
            .when((block_index == 0) & (col("open_role") == block.role), SEPARATOR)
            .otherwise(concat(lit(END), _role_header(block.role)))
        )
        return transform(
            block.texts,
            lambda text, i: struct(
                block.role.alias("role"),
                when(i == 0, prefix).otherwise(SEPARATOR).alias("before"),
                _escape_text(text).alias("text"),
            ),
        )

    return flatten(transform(blocks, build_block_segments))


def _render_segments(segments: Column, loss_role: str) -> Column:
    def loss_span(segment: Column, end: Column) -> Column:
        return when(
            segment.role == loss_role,
            struct((end - length(segment.text)).alias("start"), end.alias("end")),
        )

    def concat_with_spans(rendered: Column) -> Column:
        ends = prefix_scan(
            transform(rendered, lambda segment: length(segment)), operator.add
        )
        spans = F.filter(
            zip_with(segments, ends, loss_span), lambda span: span.isNotNull()
        )
        formatted = concat_ws("", rendered, when(col("is_last"), END))
        return struct(formatted.alias("formatted"), spans.alias("loss_spans"))

    return let(
        transform(segments, lambda segment: concat(segment.before, segment.text)),
        concat_with_spans,
    )


def _role_header(role: Column | str) -> Column:
    return concat(lit(START), _escape_role(role), lit("\n"))


def _escape_text(text: Column) -> Column:
    return regexp_replace(text, r"<([|\\])", r"<\\$1")


def _unescape_text(text: Column) -> Column:
    return regexp_replace(text, r"<\\([|\\])", "<$1")


def _escape_role(role: Column) -> Column:
    return replace(_escape_text(role), lit("\n"), lit(_NEWLINE_IN_ROLE))


def _unescape_role(role: Column) -> Column:
    return _unescape_text(replace(role, lit(_NEWLINE_IN_ROLE), lit("\n")))
