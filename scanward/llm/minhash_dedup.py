"""Near-duplicate detection using MinHash with tensored banding. Every match is verified on the full shingle sets.

Identical shingle sets are deduplicated first. Two sets are a candidate pair if they share a bucket in any hash table
(see `tensored_bands`). To avoid all-pairs comparison, each member is first compared with its bucket's representative,
which connects a cluster of near-duplicates in a linear number of comparisons. Only buckets that still span multiple
components are searched further, and no candidate pair that could merge two components is skipped.

Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle width produces a single
shingle. Shingles and sets are compared by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from scanward.arguments import require_between
from scanward.llm.sequences import Sequences, map_texts
from scanward.llm.set_filters import Threshold, build_prefix_index
from scanward.llm.staging import (
    ScratchSpace,
    broadcast_if_small,
    row_key,
    unique_column_name,
)
from scanward.llm.tensored_bands import TensoredBands, with_bucket_keys
from scanward.operators.components import connected_components
from scanward.workspace import materialize

MISS_PROBABILITY = 1e-5

# Keep the broadcast limit low: about a dozen lookup tables grow with the corpus. Broadcasting them all would exhaust
# driver memory, and their joins shuffle little data anyway.
_BROADCAST_BYTES = 8 * 1024 * 1024


def minhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text).

    Documents match if the Jaccard similarity of their shingle sets is at least `threshold`. `miss_probability` is the
    false negative rate exactly at the threshold; more similar pairs are missed far less often. `component_id` is the
    lowest id in the document's connected component, and `kept` is true for the document with that id.

    Texts are never truncated. Null texts and texts without words have no shingles and match nothing. Matching uses
    only the text, so a shared id does not link rows, and duplicate rows get the same result. `component_id` is null
    only if all ids in the component are null. Other columns are ignored, and empty input returns an empty result.
    """
    with ScratchSpace(docs.sparkSession, _BROADCAST_BYTES) as scratch:
        assignments = _assign_components(
            docs, shingle_words, threshold, miss_probability, scratch
        )
        return materialize(
            assignments.selectExpr(
                "key.doc_id", "size AS n_shingles", "component_id", "kept"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the rows of `docs` that `minhash_groups` marks as kept, preserving all columns."""
    key_col = unique_column_name(docs, "dropped")
    with ScratchSpace(docs.sparkSession, _BROADCAST_BYTES) as scratch:
        assignments = _assign_components(
            docs, shingle_words, threshold, miss_probability, scratch
        )
        duplicate_keys = materialize(
            assignments.filter("NOT kept").select(col("key").alias(key_col)).distinct()
        )
    return docs.join(
        broadcast_if_small(duplicate_keys), row_key() == col(key_col), "left_anti"
    )


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    miss_probability: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `key`, `size`, `component_id` and `kept` for every row."""
    require_between("shingle_words", width, 1)
    min_similarity = Threshold.of(threshold)
    bands = TensoredBands.for_recall(threshold, miss_probability)
    sketched = docs.select(
        row_key().alias("key"), _sketch("text", width, bands).alias("sketch")
    )
    sketches = scratch.table(sketched.select("key", "sketch.*"))
    non_empty = sketches.filter("size > 0")

    candidates = scratch.table(_filter_by_shared_half_keys(non_empty, bands, scratch))
    # Few documents are candidates, so recomputing their shingles is cheaper than storing shingles for every document.
    texts = docs.select(xxhash64("text").alias("text_hash"), "text")
    shingled = (
        scratch.join_rare_matches(
            texts, candidates.select("text_hash", "id"), "text_hash"
        )
        .dropDuplicates(["id"])
        .select("id", _tokens("text", width).alias("tokens"))
    )
    components = _BucketSearch(
        candidates, scratch.table(shingled), min_similarity, scratch
    ).components()

    with_components = non_empty.select("key", "id").join(
        scratch.broadcast_if_small(components), "id", "left"
    )
    group_key = coalesce("component", "id").alias("group")
    canonical_ids = scratch.side(
        with_components.groupBy(group_key)
        .agg(F.min("key.doc_id").alias("name"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    component_id = coalesce("name", "key.doc_id")
    return (
        sketches.join(scratch.broadcast_if_small(components), "id", "left")
        .select("key", "size", group_key)
        .join(canonical_ids, "group", "left")
        .withColumns(
            {
                "component_id": component_id,
                "kept": component_id.eqNullSafe(col("key.doc_id")),
            }
        )
    )


def _filter_by_shared_half_keys(
    sketches: DataFrame, bands: TensoredBands, scratch: ScratchSpace
) -> DataFrame:
    """Return (id, size, text_hash, left, right, typicality) for sets that may share a bucket with another set.

    A half key that is unique to one set cannot be part of a shared bucket key. Pruning those avoids generating any
    bucket keys for most of the corpus.
    """
    sets = scratch.table(
        sketches.select("id", "size", "key.text_hash", "halves").dropDuplicates(["id"])
    )
    postings = sets.select(
        "id", "size", "text_hash", posexplode("halves").alias("number", "half")
    )
    shared_half_keys = scratch.table(
        postings.groupBy("half").count().filter("count > 1")
    )
    is_left = col("number") < bands.halves
    return (
        scratch.join_rare_matches(postings, shared_half_keys, "half")
        .groupBy("id", "size", "text_hash")
        .agg(
            collect_list(when(is_left, col("half"))).alias("left"),
            collect_list(when(~is_left, col("half"))).alias("right"),
            F.sum("count").alias("typicality"),
        )
        .filter((size("left") > 0) & (size("right") > 0))
    )


class _BucketSearch:
    """Cluster `sets` that share a bucket and have similar `tokens` (id, tokens) into connected components."""

    def __init__(
        self,
        sets: DataFrame,
        tokens: DataFrame,
        threshold: Threshold,
        scratch: ScratchSpace,
    ):
        self.sets = sets
        self.tokens = tokens
        self.threshold = threshold
        self.scratch = scratch
        self.entries = with_bucket_keys(
            sets.select("id", "typicality", "left", "right")
        )

    def components(self) -> DataFrame:
        """Return (id, component) for every set."""
        buckets = self.scratch.table(
            self.entries.groupBy("bucket")
            .agg(
                count("*").alias("members"),
                max_by("id", "typicality").alias("other_id"),
            )
            .filter("members > 1")
        )
        initial_pairs = self.entries.join(
            self.scratch.broadcast_if_small(buckets), "bucket"
        ).filter("id != other_id")
        components = self._merged(
            self.sets.select("id", col("id").alias("component")), initial_pairs
        )

        bucket_components = with_bucket_keys(
            self.sets.select("id", "left", "right").join(components, "id")
        )
        unresolved_buckets = self.scratch.table(
            bucket_components.groupBy("bucket")
            .agg(
                expr("count(*) > 2 AND min(component) < max(component) AS is_contested")
            )
            .filter("is_contested")
            .select("bucket")
        )
        if unresolved_buckets.isEmpty():
            return components
        entries = self.scratch.join_rare_matches(
            self.entries.drop("typicality"), unresolved_buckets, "bucket"
        )
        return self._merged(
            components, self._remaining_pairs(self.scratch.table(entries), components)
        )

    def _remaining_pairs(self, entries: DataFrame, components: DataFrame) -> DataFrame:
        """Return a superset of the similar cross-component pairs (id, other_id) that share a bucket in `entries`.

        Texts that share a long passage collide in buckets without being similar, but their rarest shingles are
        selective. Texts made of common phrases have no rare shingles, but are spread across buckets. The bucket index
        and the prefix index both find all matches, so each set probes whichever yields fewer candidates. A set only
        probes for larger components.
        """
        members = components.join(entries.select("id").distinct(), "id").join(
            self.sets.select("id", "size"), "id"
        )
        sizes = self.scratch.side(members.groupBy("component").count())
        members = self.scratch.table(
            members.join(sizes, "component").select(
                "id", "size", struct("count", "component").alias("rank")
            )
        )
        bucket_index = entries.join(
            self.scratch.broadcast_if_small(members), "id"
        ).withColumns(
            {
                "token": col("bucket"),
                "reach": self.threshold.reach(col("size"), 0),
                "by_bucket": lit(True),
            }
        )
        prefix_index = build_prefix_index(
            members.join(self.tokens, "id"), self.threshold, self.scratch
        )
        columns = "token", "by_bucket", "id", "size", "reach", "rank"
        postings = self.scratch.table(
            bucket_index.select(*columns).union(
                prefix_index.withColumn("by_bucket", lit(False)).select(*columns)
            )
        )

        token_stats = self.scratch.table(
            postings.groupBy("token").agg(
                count("*").alias("holders"),
                F.max("rank").alias("highest"),
                F.min("size").alias("smallest"),
                F.max("reach").alias("furthest"),
            )
        )
        probes = self.scratch.table(
            postings.join(token_stats, "token").filter(
                "rank < highest AND size <= furthest AND smallest <= reach"
            )
        )
        index_choices = probes.groupBy("id").agg(
            expr("sum(IF(by_bucket, holders, -holders)) < 0 AS by_bucket")
        )
        selected_probes = self.scratch.table(
            probes.join(index_choices, ["id", "by_bucket"]).select(*columns)
        )
        return (
            selected_probes.alias("own")
            .join(postings.alias("other"), "token")
            .filter(
                "own.rank < other.rank AND own.size <= other.reach AND other.size <= own.reach"
            )
            .selectExpr("own.id", "other.id AS other_id")
        )

    def _merged(self, components: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify `pairs` and merge the `components` connected by the matches."""
        matches = (
            self._verified(pairs)
            .join(components, "id")
            .join(components.toDF("other_id", "other"), "other_id")
        )
        edges = self.scratch.table(matches.select("component", "other"))
        if not (edge_count := edges.count()):
            return components
        roots = self.scratch.side(
            connected_components(edges, edge_count).toDF("component", "root")
        )
        with_roots = components.join(roots, "component", "left")
        return self.scratch.table(
            with_roots.select("id", coalesce("root", "component").alias("component"))
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that share a bucket key and meet the threshold, filtering by size before joining shingles."""

        def join_both_sides(df: DataFrame, details: DataFrame) -> DataFrame:
            return df.join(details, "id").join(
                details.toDF(*[f"other_{c}" for c in details.columns]), "other_id"
            )

        min_overlap = self.threshold.required_overlap(col("size"), col("other_size"))
        shares_key = arrays_overlap("left", "other_left") & arrays_overlap(
            "right", "other_right"
        )
        candidates = (
            join_both_sides(
                pairs.select("id", "other_id").distinct(),
                self.sets.select("id", "size", "left", "right"),
            )
            .filter(shares_key & (least("size", "other_size") >= min_overlap))
            .select("id", "other_id", min_overlap.alias("required"))
        )
        overlap = size(array_intersect("tokens", "other_tokens"))
        return (
            join_both_sides(candidates, self.tokens)
            .filter(overlap >= col("required"))
            .select("id", "other_id")
        )


def _shingle_sets(texts: list[bytes], width: int) -> Sequences:
    """Return each text's distinct shingles. Short texts are padded with empty words, which never match real words."""

    def normalize_and_pad(text: bytes) -> str:
        words = text.lower().split()
        return (
            (b" ".join([b"", *words]) + b" " * (width - len(words))).decode("latin-1")
            if words
            else ""
        )

    characters = Sequences.of_characters(list(map(normalize_and_pad, texts)))
    shingles = characters.grouped(np.flatnonzero(characters.symbols == ord(" "))).grams(
        width
    )
    for text_shingles in shingles.split():
        text_shingles.sort()
    return shingles.take(np.flatnonzero(~shingles.repeats_previous()))


def _tokens(text_col: str, width: int) -> Column:
    def shingle_batch(texts: list[bytes]) -> pa.Array:
        sets = _shingle_sets(texts, width)
        return pa.ListArray.from_arrays(
            pa.array(sets.bounds, pa.int32()), sets.symbols.view(np.int64)
        )

    return map_texts(text_col, shingle_batch, "array<bigint>")


def _sketch(text_col: str, width: int, bands: TensoredBands) -> Column:
    """Sketch each text's shingle set as (id, size, halves), where `id` is a hash of the whole set."""

    def sketch_batch(texts: list[bytes]) -> pa.Array:
        sets = _shingle_sets(texts, width)
        ids = np.diff(
            np.append(np.uint64(0), np.cumsum(sets.symbols))[sets.bounds]
        ).view(np.int64)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * 2 * bands.halves
        half_keys = pa.ListArray.from_arrays(offsets, bands.sketch(sets).ravel())
        return pa.StructArray.from_arrays(
            [ids, sets.lengths(), half_keys], ["id", "size", "halves"]
        )

    return map_texts(
        text_col, sketch_batch, "struct<id:bigint,size:bigint,halves:array<bigint>>"
    )
