"""Detect benchmark contamination in documents, using only DataFrame operations.

A document window with the same word count as a benchmark item is a leak if
  1. the SimHash fingerprints of their words differ in at most `radius` bits, and
  2. the weighted Jaccard similarity of their word shingles is at least `threshold`.
Shingles are IDF-weighted over the benchmark, so wording shared by many items contributes little. Words are lowercased
runs of letters and digits, so matching ignores case, punctuation and line breaks.

All windows of every item length are considered. A window with none of the highest-weight shingles of any item of its
length cannot meet the second condition, so prefix filtering prunes nearly all of a corpus before fingerprinting. Both
conditions are computed as sliding sums, so the cost per leak is linear in the item's length.
"""

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from scanward.arguments import require_between
from scanward.llm.expressions import hash_words, let, null_to_empty, shingles
from scanward.llm.set_filters import Threshold
from scanward.llm.simhash import (
    BITS,
    hamming_join,
    estimate_hamming_radius,
    window_fingerprints,
)
from scanward.llm.sliding import window_sums
from scanward.llm.staging import (
    ScratchSpace,
    broadcast_if_small,
    join_rare_matches,
    row_key,
    unique_column_name,
)
from scanward.workspace import materialize

SHINGLE_WORDS = 5
# Changing one word alters five shingles, which already lowers the similarity of a 40-word item to 0.76.
THRESHOLD = 0.5
# Target recall of the SimHash filter for windows whose similarity is right at the threshold.
RECALL_AT_THRESHOLD = 0.95
# Weights are fixed-point integers (thousandths) so that their sums are exact.
WEIGHT_UNIT = 1000

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int | None = None,
    fewest_words: int = 1,
) -> DataFrame:
    """Find `benchmark` items (item_id, text) in `docs` (doc_id, text) and return the best window for each pair.

    The output columns are doc_id, item_id, similarity, distance, first_word (0-based) and n_words. Items and documents
    are never truncated; an item shorter than a shingle is treated as one shingle. Raise `fewest_words` to exclude
    items short enough to match by chance. If `radius` is omitted, it is derived from the threshold.

    Null and empty texts on either side match nothing, and empty input on either side returns an empty result. Null
    ids are reported like any other, duplicate rows count once, and other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        leaks = _find_leaking_windows(
            docs, benchmark, shingle_words, threshold, radius, fewest_words, scratch
        )
        best = _select_best_windows(leaks, "key", "item_id")
        return materialize(best.select("key.doc_id", *best.columns[1:]))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int | None = None,
    fewest_words: int = 1,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    key_col = unique_column_name(docs, "leaking")
    with ScratchSpace(docs.sparkSession) as scratch:
        leaks = _find_leaking_windows(
            docs, benchmark, shingle_words, threshold, radius, fewest_words, scratch
        )
        contaminated_keys = materialize(
            leaks.select(F.col("key").alias(key_col)).distinct()
        )
    return docs.join(
        broadcast_if_small(contaminated_keys), row_key() == F.col(key_col), "left_anti"
    )


def default_radius(threshold: float) -> int:
    """Derive the Hamming radius. Equal-sized sets with Jaccard similarity `t` have cosine similarity `2t / (1 + t)`."""
    return estimate_hamming_radius(2 * threshold / (1 + threshold), RECALL_AT_THRESHOLD)


def _find_leaking_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    radius: int | None,
    fewest_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the best matching window per segment and item: key, item_id, similarity, distance, first_word, n_words."""
    min_similarity = Threshold.of(threshold)
    radius = default_radius(threshold) if radius is None else radius
    require_between("shingle_words", width, 1, 16)
    require_between("radius", radius, 0, BITS)
    require_between("fewest_words", fewest_words, 1)
    items = scratch.table(_extract_passages(benchmark, fewest_words))
    passages = items.drop("item_id").distinct()
    n_passages, max_words, widths = passages.agg(
        count("*"), F.max("n_words"), collect_set(_effective_shingle_width(width))
    ).first()
    widths = widths or [width]
    shingles_col = coalesce(
        *[
            when(_effective_shingle_width(width) == w, shingles(F.col("words"), w))
            for w in widths
        ]
    )

    passage_shingles = passages.select(
        "passage", "n_words", explode(array_distinct(shingles_col)).alias("shingle")
    )
    weight = F.round(WEIGHT_UNIT * log1p(n_passages / count("*"))).cast("long")
    weights = scratch.side(
        passage_shingles.groupBy("shingle").agg(weight.alias("weight"))
    )
    passage_weight = F.sum("weight").over(Window.partitionBy("passage"))
    passage_shingles = scratch.table(
        passage_shingles.join(weights, "shingle").withColumn(
            "passage_weight", passage_weight
        )
    )

    texts = docs.select(row_key().alias("key"), "text")
    candidates = scratch.table(
        _candidate_segments(
            texts,
            scratch.table(_weighted_prefix_shingles(passage_shingles, min_similarity)),
            widths,
            scratch,
        )
    )
    segments = scratch.table(
        candidates.select("stretch", "n_words", "words").distinct()
    )
    probes = window_fingerprints(segments, "stretch", max_words or 0)
    indexed = window_fingerprints(passages, "passage", max_words or 0).drop("start")
    simhash_matches = scratch.table(
        hamming_join(scratch.table(probes), indexed, ["n_words"], radius, scratch)
    )

    shingled = segments.select(
        "stretch",
        (F.col("n_words") - _effective_shingle_width(width) + 1).alias("span"),
        shingles_col,
    )
    # A shingle absent from the benchmark gets the same weight as one that occurs in a single item.
    unseen_weight = round(WEIGHT_UNIT * math.log1p(n_passages))
    overlaps = _compute_weighted_overlap(
        simhash_matches,
        shingled.toDF("stretch", "span", "shingles"),
        passage_shingles,
        weights,
        unseen_weight,
    )
    leaks = overlaps.filter(
        F.col("common") * min_similarity.denominator
        >= F.col("either") * min_similarity.numerator
    ).withColumns(
        {"similarity": F.col("common") / F.col("either"), "first_word": F.col("start")}
    )
    return (
        candidates.select("key", "first_start", "stretch")
        .join(
            scratch.side(_select_best_windows(leaks, "stretch", "passage")), "stretch"
        )
        .join(broadcast_if_small(items.select("passage", "item_id")), "passage")
        .withColumn("first_word", F.col("first_start") + F.col("first_word"))
    )


def _select_best_windows(leaks: DataFrame, *keys: str) -> DataFrame:
    sort_key = struct(
        -F.col("similarity"), "similarity", "distance", "first_word", "n_words"
    )
    return (
        leaks.groupBy(*keys)
        .agg(F.min(sort_key).dropFields("col1").alias("best"))
        .select(*keys, "best.*")
    )


def _compute_weighted_overlap(
    matches: DataFrame,
    segments: DataFrame,
    passage_shingles: DataFrame,
    weights: DataFrame,
    unseen_weight: int,
) -> DataFrame:
    """Compute the shingle intersection (`common`) and union (`either`) weights for each matched window and passage."""
    pair_keys = ["stretch", "passage"]
    weight = coalesce("weight", lit(unseen_weight))
    is_shared = isnotnull("is_shared")
    shingle_lookup = broadcast_if_small(
        passage_shingles.select("passage", "shingle", lit(True).alias("is_shared"))
    )
    occurrences = (
        matches.select(*pair_keys)
        .distinct()
        .join(segments, "stretch")
        .select(*pair_keys, "span", posexplode("shingles").alias("at", "shingle"))
        .join(weights, "shingle", "left")
        .join(shingle_lookup, ["passage", "shingle"], "left")
        .withColumnRenamed("shingle", "value")
    )
    sums = window_sums(
        occurrences, pair_keys, common=when(is_shared, weight).otherwise(0), own=weight
    )
    totals = broadcast_if_small(
        passage_shingles.select("passage", "passage_weight").distinct()
    )
    overlaps = matches.join(sums, [*pair_keys, "start"]).join(totals, "passage")
    return overlaps.withColumn(
        "either", F.col("passage_weight") + F.col("own") - F.col("common")
    )


def _extract_passages(benchmark: DataFrame, fewest_words: int) -> DataFrame:
    """Tokenize the benchmark into (item_id, passage, n_words, words), where `passage` is a hash of the words."""
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .select(
            "item_id",
            xxhash64("words").alias("passage"),
            F.size("words").alias("n_words"),
            "words",
        )
        .filter(F.col("n_words") >= fewest_words)
        .distinct()
    )


def _weighted_prefix_shingles(
    passage_shingles: DataFrame, min_similarity: Threshold
) -> DataFrame:
    """Return each passage's prefix as (shingle, n_words). A window with no prefix shingle is below the threshold."""
    by_weight_desc = Window.partitionBy("passage").orderBy(desc("weight"), "shingle")
    ranked = passage_shingles.withColumn(
        "weight_before", F.sum("weight").over(by_weight_desc) - F.col("weight")
    )
    return (
        ranked.filter(
            F.col("weight_before") <= min_similarity.spare(F.col("passage_weight"))
        )
        .select("shingle", "n_words")
        .distinct()
    )


def _candidate_segments(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], scratch: ScratchSpace
) -> DataFrame:
    """Return the segments covering the candidate windows: key, n_words, first_start, `words` and their hash `stretch`.

    Window starts are bucketed into tiles of one window length, so segments are short and never share a window.
    """
    size = F.col("n_words")
    pos = F.col("place")
    tile = F.col("tile")
    shingle_cols = [
        posexplode(shingles(_words("text"), width)).alias("place", "shingle")
        for width in widths
    ]
    corpus = functools.reduce(
        DataFrame.union, [texts.select("key", col) for col in shingle_cols]
    )
    min_start = greatest(pos - (size - _effective_shingle_width(max(widths))), lit(0))
    ranges = (
        join_rare_matches(corpus, prefixes, "shingle")
        .withColumn(
            "tile", explode(sequence(floor(min_start / size), floor(pos / size)))
        )
        .groupBy("key", "n_words", "tile")
        .agg(
            F.min(greatest(min_start, tile * size)).cast("int").alias("first_start"),
            F.max(least(pos, (tile + 1) * size - 1)).cast("int").alias("last_start"),
        )
        .groupBy("key")
        .agg(
            collect_list(struct("n_words", "first_start", "last_start")).alias("ranges")
        )
    )

    def extract_segments(words: Column) -> Column:
        def build_segment(bounds: Column) -> Column:
            last_start = least(
                bounds.last_start, greatest(F.size(words) - bounds.n_words, lit(0))
            )
            covered = F.slice(
                words,
                bounds.first_start + 1,
                bounds.last_start - bounds.first_start + bounds.n_words,
            )
            return bounds.withField("last_start", last_start).withField(
                "words", covered
            )

        return transform("ranges", build_segment)

    segments = texts.join(scratch.side(ranges), "key").select(
        "key", inline(let(_words("text"), extract_segments))
    )
    return segments.filter("first_start <= last_start").withColumn(
        "stretch", xxhash64("n_words", "words")
    )


def _effective_shingle_width(width: int) -> Column:
    return least("n_words", lit(width))


def _words(text: str) -> Column:
    return hash_words(
        regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)
    )
