"""Corpus-wide line deduplication using an exact set-similarity join on DataFrames.

A line's tokens are its distinct lowercased word shingles, or its words when `shingle_words=1`. A line with fewer
words than the shingle width produces one token. A line is repeated if its Jaccard similarity to any earlier line,
repeated or not, meets the threshold. Lines are ordered by `doc_id`, then by position in the text. Tokens and sets
are compared by 64-bit hashes.

By default everything runs in the JVM. With `numpy_shingles`, lines are tokenized in Python workers, which gives
the same result in less CPU time; the join itself is unchanged.
"""

import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from scanward.arguments import require_between
from scanward.functions.json_text import with_column_once
from scanward.llm.expressions import (
    hash_words,
    let,
    shingles_at_each_word,
    drop_partial_shingles,
)
from scanward.llm.line_tokens import shingle_set
from scanward.llm.set_filters import (
    Size,
    Threshold,
    filter_candidate_sets,
    build_prefix_index,
)
from scanward.llm.set_partitions import (
    find_candidate_pairs,
    can_partition,
    build_index_keys,
    build_probe_keys,
)
from scanward.llm.staging import (
    ScratchSpace,
    broadcast_if_small,
    join_rare_matches,
    row_key,
    unique_column_name,
)
from scanward.workspace import materialize

# Lines with a token above this frequency are first compared with a few likely matches.
HOT_TOKEN_FREQUENCY = 8
# The partition filter is worthwhile for lines with more than HIGH_PAIRS_PER_TOKEN candidate pairs per token, provided
# their total exceeds SMALL_JOIN_PAIRS. These thresholds choose between two exact plans and do not affect the result.
HIGH_PAIRS_PER_TOKEN = 4
SMALL_JOIN_PAIRS = 1_000_000


def remove_repeated_lines(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    drop_emptied: bool = False,
    numpy_shingles: bool = False,
) -> DataFrame:
    """Remove repeated lines from `text`, preserving all columns of `docs`; see `mark_repeated_lines`.

    With `drop_emptied`, documents that lose all their words as a result are dropped.
    """
    repeats_col = unique_column_name(docs, "repeated_lines")
    marked = mark_repeated_lines(
        docs,
        shingle_words=shingle_words,
        threshold=threshold,
        name=repeats_col,
        numpy_shingles=numpy_shingles,
    )
    if drop_emptied:
        num_nonblank_lines = regexp_count("text", lit(r"[^\x20\x09-\x0D][^\n]*"))
        marked = marked.filter(
            (F.size(repeats_col) == 0) | (F.size(repeats_col) < num_nonblank_lines)
        )
    return marked.withColumn("text", drop_lines("text", repeats_col)).drop(repeats_col)


def mark_repeated_lines(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    name: str = "repeated_lines",
    numpy_shingles: bool = False,
) -> DataFrame:
    """Add a column `name` to `docs` (doc_id, text) with the zero-based numbers of each row's repeated lines.

    Lines are split on line feeds. Blank lines never count as repeated, so null and empty texts get an empty array.
    Null ids sort first. Rows that share an id are ordered by text hash; if their texts are also equal, they are
    treated as one document and get the same result. Other columns pass through, but an existing column `name` is
    replaced. Lines and texts are never truncated, and empty input produces an empty result.
    """
    require_between("shingle_words", shingle_words, 1, 16)
    key_col = unique_column_name(docs, f"{name}_key")
    numbers_col = unique_column_name(docs, f"{name}_numbers")
    texts = docs.select(row_key().alias("key"), "text")
    tokenize = functools.partial(
        _numpy_token_sets if numpy_shingles else _token_sets, width=shingle_words
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        positions = _find_repeated_positions(
            texts, tokenize, Threshold.of(threshold), scratch
        )
        repeats_by_doc = positions.groupBy("place.key").agg(
            sort_array(collect_set("place.line_no"))
        )
        repeats_by_doc = materialize(repeats_by_doc.toDF(key_col, numbers_col))
    marked = docs.join(
        broadcast_if_small(repeats_by_doc), row_key() == col(key_col), "left"
    )
    return marked.withColumn(
        name, coalesce(numbers_col, array().cast("array<int>"))
    ).drop(key_col, numbers_col)


def drop_lines(text: Column | str, line_numbers: Column | str) -> Column:
    """Remove the lines at the zero-based `line_numbers` from `text`. Null text stays null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return coalesce(
        when(F.size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines)),
        text,
    )


def _find_repeated_positions(
    texts: DataFrame,
    tokenize: Callable[..., DataFrame],
    threshold: Threshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each repeated line's `place` (key, line_no). Only a set's first occurrence enters the similarity join."""
    all_lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    prefixes = tokenize(all_lines, wanted=threshold.screening_length).withColumnRenamed(
        "tokens", "lowest"
    )
    lines = scratch.table(prefixes).filter("size > 0")

    # A set so small that one extra token drops its similarity below the threshold can only match exact duplicates.
    fuzzy_matchable = lines.filter(threshold.reach(col("size"), 0) > col("size"))
    candidate_lines = _first_lines(
        texts, filter_candidate_sets(fuzzy_matchable, threshold, scratch), scratch
    )
    candidate_sets = scratch.table(tokenize(candidate_lines, wanted=lambda size: size))
    matched_ids = _find_sets_with_earlier_match(
        candidate_sets.withColumnRenamed("place", "first"), threshold, scratch
    )

    def lookup_positions(ids: DataFrame, source: DataFrame) -> DataFrame:
        return join_rare_matches(source.select("id", "place"), scratch.table(ids), "id")

    duplicates = scratch.table(
        lookup_positions(
            lines.groupBy("id").count().filter("count > 1").select("id"), lines
        )
    )
    later_duplicates = duplicates.join(
        scratch.side(_first_positions(duplicates)), "id"
    ).filter("place != first")
    return later_duplicates.select("place").union(
        lookup_positions(matched_ids, candidate_sets).select("place")
    )


def _first_positions(lines: DataFrame) -> DataFrame:
    return lines.groupBy("id").agg(F.min("place").alias("first"))


def _first_lines(
    texts: DataFrame, lines: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return (key, line_no, line) for the first occurrence of each id in `lines`.

    Re-reading these few lines is cheaper than storing the text of every line.
    """
    numbers_by_doc = (
        _first_positions(lines)
        .groupBy("first.key")
        .agg(collect_list("first.line_no").alias("numbers"))
    )
    selected_lines = let(
        split("text", "\n"),
        lambda doc_lines: transform("numbers", lambda i: doc_lines[i]),
    )
    numbered_lines = inline(arrays_zip("numbers", selected_lines)).alias(
        "line_no", "line"
    )
    return (
        texts.join(scratch.side(numbers_by_doc), "key")
        .select("key", numbered_lines)
        .distinct()
    )


def _token_sets(
    lines: DataFrame, width: int, wanted: Callable[[Size], Size]
) -> DataFrame:
    """Tokenize (key, line_no, line) rows into (place, id, size, tokens), skipping blank lines.

    `id` is a hash of the full token set, and `tokens` holds its `wanted(size)` lowest tokens.
    """
    # Splitting on a single space avoids the regex engine, so only lines with irregular whitespace go through a regex.
    line = col("line")
    needs_cleanup = functools.reduce(
        operator.or_, map(line.contains, ("  ", "\t", "\v", "\f", "\r"))
    )
    normalized = trim(
        when(needs_cleanup, regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(
            line
        )
    )
    lines = with_column_once(lines, "line", normalized).filter(line != "")
    # Spark interprets lambdas, so lambda-free expressions go in separate projections where codegen applies.
    shingled = lines.withColumn(
        "started", shingles_at_each_word(hash_words(split(lower(line), " ")), width)
    )
    sets = with_column_once(
        shingled,
        "tokens",
        array_distinct(sort_array(drop_partial_shingles(col("started"), width))),
    )
    return sets.selectExpr(
        "struct(key, line_no) AS place",
        "xxhash64(tokens) AS id",
        "bigint(size(tokens)) AS size",
        "tokens",
    ).withColumn("tokens", F.slice("tokens", 1, wanted(col("size")).cast("int")))


def _numpy_token_sets(
    lines: DataFrame, width: int, wanted: Callable[[Size], Size]
) -> DataFrame:
    """Tokenize like `_token_sets`, using NumPy and different hashes. Whitespace-only lines are kept with size 0."""
    tokens = shingle_set(lower("line"), width, wanted).alias("set")
    return (
        lines.filter("line != ''")
        .select(struct("key", "line_no").alias("place"), tokens)
        .select("place", "set.*")
    )


def _find_sets_with_earlier_match(
    sets: DataFrame, threshold: Threshold, scratch: ScratchSpace
) -> DataFrame:
    """Return the `id` of each distinct set (id, first, size, tokens) that is similar to an earlier set.

    One match is enough to mark a line. Lines with a hot token are therefore compared with its leading postings
    first, and only unmatched lines are searched further. This avoids enumerating all pairs of near-duplicates.
    """
    postings = scratch.table(build_prefix_index(sets, threshold, scratch))
    is_hot = col("frequency") > HOT_TOKEN_FREQUENCY
    hot_postings = postings.filter(is_hot)
    likely_pairs = _candidate_pairs(
        postings, postings.filter(~is_hot).unionByName(_leading_postings(hot_postings))
    )
    matched_ids = scratch.table(_verified(likely_pairs, sets, threshold))
    unmatched = hot_postings.join(broadcast_if_small(matched_ids), "id", "left_anti")
    pairs = scratch.table(
        _remaining_candidates(unmatched, hot_postings, sets, threshold, scratch)
    )
    paired_ids = scratch.side(
        pairs.select(explode(array("id", "earlier_id")).alias("id")).distinct()
    )
    return matched_ids.union(
        _verified(pairs, sets.join(paired_ids, "id", "left_semi"), threshold)
    )


def _remaining_candidates(
    unmatched: DataFrame,
    hot_postings: DataFrame,
    sets: DataFrame,
    threshold: Threshold,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `_candidate_pairs` of `unmatched` and `hot_postings` that can match, plus some false positives.

    A boilerplate line has no rare token and would be paired with a fixed fraction of all such lines. Its candidates
    are pruned with the partition filter, unless the pair counts show that this would save no work.
    """
    pair_count = F.sum("frequency").alias("meetings")
    # At later prefix positions, the positional filter rejects even candidates of the same size.
    pair_counts = (
        unmatched.filter("size <= reach").groupBy("id", "size").agg(pair_count)
    )
    high_fanout = pair_counts.filter(
        col("meetings") > HIGH_PAIRS_PER_TOKEN * col("size")
    ).drop("size")
    if (
        not can_partition(threshold)
        or (high_fanout.agg(F.sum("meetings")).first()[0] or 0) <= SMALL_JOIN_PAIRS
    ):
        return _candidate_pairs(unmatched, hot_postings)

    high_fanout = scratch.side(high_fanout)
    probe_tokens = scratch.side(
        unmatched.join(high_fanout, "id", "left_semi").select("token").distinct()
    )
    candidate_ids = scratch.side(
        hot_postings.join(probe_tokens, "token", "left_semi").select("id").distinct()
    )
    probes = scratch.table(
        build_probe_keys(sets.join(high_fanout, "id", "left_semi"), threshold)
    )
    index = scratch.table(
        build_index_keys(sets.join(candidate_ids, "id", "left_semi"), threshold)
    )
    key_counts = scratch.table(index.groupBy("key").count())
    hit_counts = (
        probes.join(key_counts, "key").groupBy("id").agg(F.sum("count").alias("hits"))
    )
    partitioned_ids = scratch.side(
        hit_counts.join(high_fanout, "id").filter("hits < meetings").select("id")
    )
    partition_pairs = find_candidate_pairs(
        probes.join(partitioned_ids, "id", "left_semi"), index, threshold
    )
    prefiltered = unmatched.join(
        scratch.table(partition_pairs.toDF("id", "earlier_id")), "id"
    )
    unfiltered = unmatched.join(partitioned_ids, "id", "left_anti")
    return _candidate_pairs(prefiltered, hot_postings, "earlier_id").union(
        _candidate_pairs(unfiltered, hot_postings)
    )


def _leading_postings(postings: DataFrame) -> DataFrame:
    """Return the postings whose token has a lower prefix position than it has in any earlier line."""
    earliest = F.min(struct("first", "id", "size", "reach")).alias("earliest")
    by_position = postings.groupBy("token", "frequency", "position").agg(earliest)
    running_min = F.min("earliest").over(
        Window.partitionBy("token").orderBy("position")
    )
    leading = by_position.withColumn("record", running_min).filter("earliest = record")
    return leading.select("token", "frequency", "position", "earliest.*")


def _candidate_pairs(
    probe_postings: DataFrame, index_postings: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Return the (id, earlier_id) pairs that pass the prefix, length and positional filters."""
    earlier_postings = index_postings.withColumnRenamed("id", "earlier_id")
    pairs = probe_postings.alias("own").join(
        earlier_postings.alias("other"), ["token", *extra_join_keys]
    )
    candidates = pairs.filter(
        "other.size <= own.reach AND own.size <= other.reach AND other.first < own.first"
    )
    return candidates.select("id", "earlier_id").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    tokens = sets.select("id", "tokens")
    joined = pairs.join(tokens, "id").join(
        tokens.toDF("earlier_id", "earlier_tokens"), "earlier_id"
    )
    min_overlap = threshold.required_overlap(
        F.size("tokens").cast("long"), F.size("earlier_tokens")
    )
    return (
        joined.filter(
            F.size(array_intersect("tokens", "earlier_tokens")) >= min_overlap
        )
        .select("id")
        .distinct()
    )
