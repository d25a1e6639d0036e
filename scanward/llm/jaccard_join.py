"""Exact Jaccard self-join of documents on word shingles, using T-occurrence search in a sharded inverted index.

Identical shingle sets are deduplicated first. Candidate sets are then sorted by their lowest shingle hashes, which
co-locates most near-duplicates, and split into shards of bounded size. Each task indexes one shard and queries it
with DivideSkip, both for the shard's own sets (`residents`) and for probe sets routed from other shards by their
rarest shingles (`visitors`).

Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than the shingle width
produces one shingle; a null or blank text produces none and never matches. Shingles and sets are compared by
64-bit hashes.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    count,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    struct,
)

from scanward.arguments import require_between
from scanward.llm.divide_skip import InvertedIndex
from scanward.llm.sequences import Sequences, map_texts, hash_pairs, mix64
from scanward.llm.set_filters import (
    Threshold,
    filter_candidate_sets,
    build_prefix_index,
)
from scanward.llm.staging import (
    ScratchSpace,
    broadcast_if_small,
    row_key,
    unique_column_name,
)
from scanward.operators.components import connected_components
from scanward.operators.ordering import scan_in_order
from scanward.workspace import materialize

SHARD_SHINGLES = 2**18

_LINKS_SCHEMA = "id bigint, other_id bigint, similarity double"


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    `component_id` is the lowest id in the document's connected component, including its own. The search skips links
    within a known component, so the cost of a large near-duplicate group scales with its size rather than its number
    of pairs. Rows are linked by text only: a duplicate id creates no link, and a row with a null id can connect
    other rows but never supplies the component id. Texts are never truncated. Other columns are ignored, and empty
    input produces an empty result.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = _ShardedSets(
            docs, shingle_words, threshold, shard_shingles, scratch
        ).grouped_rows()
        return materialize(
            rows.selectExpr(
                "key.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
            )
        )


def keep_one_per_group(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> DataFrame:
    """Return the row with the lowest id in each of the `near_duplicate_groups`, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    with ScratchSpace(docs.sparkSession) as scratch:
        rows = _ShardedSets(
            docs, shingle_words, threshold, shard_shingles, scratch
        ).grouped_rows()
        key_counts = rows.groupBy(
            F.col("key").alias(key_col), expr("key = first").alias("is_first")
        ).count()
        duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT is_first"))

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys.select(key_col)), row_key() == F.col(key_col), how
        )

    unique_docs = join_docs(duplicate_keys, "left_anti")
    keys_to_dedup = duplicate_keys.filter("is_first")
    if keys_to_dedup.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(keys_to_dedup, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_shingles: int = SHARD_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the full join as equivalence classes of identical shingle sets and all links between classes.

    The first DataFrame is (doc_id, n_shingles, class_id), where `class_id` is the lowest id in the class, or the
    document's own id if it has no words. The second is (class_id, other_class_id, similarity), lower id first. It
    has one row per link, so prefer `near_duplicate_groups` when near-duplicate groups are very large.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sets = _ShardedSets(docs, shingle_words, threshold, shard_shingles, scratch)
        class_ids = sets.distinct.select("id", F.col("first.key.doc_id").alias("name"))
        membership = sets.rows.join(class_ids, "id", "left").select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            coalesce("name", "key.doc_id").alias("class_id"),
        )
        id_cols = least("name", "other_name").alias("class_id"), greatest(
            "name", "other_name"
        ).alias("other_class_id")
        links = (
            sets.all_links()
            .join(class_ids, "id")
            .join(class_ids.toDF("other_id", "other_name"), "other_id")
        )
        return materialize(membership), materialize(
            links.select(*id_cols, "similarity")
        )


class _ShingleSet(NamedTuple):
    shard: int
    is_visitor: bool
    id: int
    component: int
    tokens: np.ndarray


_Link = tuple[int, int, float]
_ShardSearch = Callable[
    [InvertedIndex, list[_ShingleSet], Iterator[_ShingleSet]], Iterator[_Link]
]


class _ShardedSets:
    """The shingle sets of a corpus, sharded and staged for similarity search."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        shard_shingles: int,
        scratch: ScratchSpace,
    ):
        require_between("shingle_words", shingle_words, 1)
        require_between("shard_shingles", shard_shingles, 1)
        self.scratch = scratch
        self.threshold = Threshold.of(threshold)
        texts = docs.select(row_key().alias("key"), "text")
        summary = _summarize_shingle_set("text", shingle_words, self.threshold).alias(
            "summary"
        )
        self.rows = scratch.table(
            texts.select("key", summary).select("key", "summary.*")
        )
        self.distinct = scratch.table(
            self.rows.filter("size > 0")
            .groupBy("id", "size")
            .agg(
                F.min(struct(isnull("key.doc_id"), "key")).alias("first"),
                count("*").alias("copies"),
                any_value("lowest").alias("lowest"),
            )
        )

        candidates = filter_candidate_sets(self.distinct, self.threshold, scratch)
        self.tokens = scratch.table(
            texts.join(
                scratch.side(candidates.select("first.key", "id", "size")), "key"
            )
            .dropDuplicates(["id"])
            .select("id", "size", _tokens("text", shingle_words).alias("tokens"))
        )
        prefix_index = scratch.table(
            build_prefix_index(self.tokens, self.threshold, scratch)
        )
        searchable = self.tokens.select(
            "id", "size", F.slice("tokens", 1, 4).alias("lowest")
        )
        searchable = scratch.table(
            searchable.join(prefix_index.select("id").distinct(), "id")
        )
        running_totals = scan_in_order(
            searchable, order=["lowest", "id"], running={"so_far": F.col("size")}
        )
        shard = floor((F.col("so_far") - F.col("size")) / shard_shingles)
        self.homes = scratch.table(running_totals.select("id", shard.alias("shard")))
        self.postings = prefix_index.join(broadcast_if_small(self.homes), "id")
        self.directory = scratch.table(
            self.postings.groupBy("token", F.col("shard").alias("host")).agg(
                F.min("size").alias("smallest"), F.max("reach").alias("furthest")
            )
        )

    def all_links(self) -> DataFrame:
        probes = self._visits(self.postings, F.col("host") > F.col("shard"))
        return self._search(
            self.homes.withColumn("component", F.col("id")), probes, _find_all_links
        )

    def grouped_rows(self) -> DataFrame:
        """Return each row's `key` and `size`, with the key of its group's first row as `first`."""
        linked_sets = self.scratch.table(
            self.distinct.join(self._components(), "id", "left")
            .filter("component IS NOT NULL OR copies > 1")
            .select("id", coalesce("component", "id").alias("component"), "first")
        )
        first_keys = self.scratch.side(
            linked_sets.groupBy("component").agg(
                F.min("first")["key"].alias("group_first")
            )
        )
        group_labels = self.scratch.side(
            linked_sets.join(first_keys, "component").select("id", "group_first")
        )
        return self.rows.join(group_labels, "id", "left").select(
            "key", "size", coalesce("group_first", "key").alias("first")
        )

    def _components(self) -> DataFrame:
        """Compute (id, component) for the sharded sets in two search passes.

        In the first pass, only one representative set per shingle probes other shards, which is enough to connect
        a large group across shards. Any link still missing has an endpoint outside the dominant component of the
        pair's first shared shingle, so the second pass probes only with sets outside that component.
        """
        is_other_shard = F.col("host") != F.col("shard")
        representatives = self.postings.groupBy("token").agg(
            F.min(struct("position", "id", "size", "reach", "shard")).alias("leader")
        )
        probes = self._visits(
            representatives.select("token", "leader.*"), is_other_shard
        )
        assignments = self.homes.withColumn("component", F.col("id"))
        assignments = self._merged(
            assignments, self._search(assignments, probes, _find_spanning_links)
        )

        postings = self.postings.join(
            broadcast_if_small(assignments.drop("shard")), "id"
        )
        shared_tokens = (
            postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                max_by("component", "count").alias("dominant"),
                count("*").alias("components"),
            )
            .filter("components > 1")
        )
        minority_postings = postings.join(
            self.scratch.side(shared_tokens), "token"
        ).filter("component != dominant")
        probes = self._visits(minority_postings, is_other_shard)
        if not probes.isEmpty():
            assignments = self._merged(
                assignments, self._search(assignments, probes, _find_probe_links)
            )
        return assignments.drop("shard")

    def _merged(self, assignments: DataFrame, links: DataFrame) -> DataFrame:
        """Return `assignments` after merging the components connected by `links`."""
        if not (num_links := links.count()):
            return assignments
        roots = connected_components(links.select("id", "other_id"), num_links).toDF(
            "component", "root"
        )
        with_roots = assignments.join(self.scratch.side(roots), "component", "left")
        return self.scratch.table(
            with_roots.select(
                "id", "shard", coalesce("root", "component").alias("component")
            )
        )

    def _visits(self, postings: DataFrame, shard_filter: Column) -> DataFrame:
        """Return (id, shard) probes for shards where `postings` may match under the length and positional filters."""
        passes_filters = (F.col("size") <= F.col("furthest")) & (
            F.col("smallest") <= F.col("reach")
        )
        target_shards = postings.join(self.directory, "token").filter(
            shard_filter & passes_filters
        )
        return self.scratch.table(
            target_shards.select("id", F.col("host").alias("shard")).distinct()
        )

    def _search(
        self, assignments: DataFrame, probes: DataFrame, search: _ShardSearch
    ) -> DataFrame:
        """Run `search` per shard. Local sets sort first and are indexed, so any number of probes can be streamed."""
        probe_sets = probes.join(assignments.drop("shard"), "id").withColumn(
            "is_visitor", lit(True)
        )
        shard_rows = (
            assignments.withColumn("is_visitor", lit(False))
            .unionByName(probe_sets)
            .join(self.tokens, "id")
            .select(*_ShingleSet._fields)
            .repartition("shard")
            .sortWithinPartitions("shard", "is_visitor")
        )
        return self.scratch.table(
            shard_rows.mapInArrow(
                functools.partial(_search_shards, search, self.threshold), _LINKS_SCHEMA
            )
        )


def _search_shards(
    search: _ShardSearch, threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_sets(batch: pa.RecordBatch) -> Iterator[_ShingleSet]:
        *scalar_cols, tokens = batch.columns
        return map(
            _ShingleSet,
            *[col.to_pylist() for col in scalar_cols],
            (row.values.to_numpy() for row in tokens),
        )

    for _, rows in itertools.groupby(
        itertools.chain.from_iterable(map(read_sets, batches)), lambda row: row.shard
    ):
        residents, visitors = [], iter(())
        for shingle_set in rows:
            if shingle_set.is_visitor:
                visitors = itertools.chain([shingle_set], rows)
                break
            residents.append(shingle_set)
        links = search(
            InvertedIndex([local_set.tokens for local_set in residents], threshold),
            residents,
            visitors,
        )
        while chunk := list(itertools.islice(links, 10_000)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["id", "other_id", "similarity"]
            )


def _find_all_links(
    index: InvertedIndex, residents: list[_ShingleSet], visitors: Iterator[_ShingleSet]
) -> Iterator[_Link]:
    eligible = np.ones(len(residents), bool)
    for probe in visitors:
        for match_idx, similarity in index.similar_to(probe.tokens, eligible):
            yield probe.id, residents[match_idx].id, similarity
    for set_idx, local_set in enumerate(residents):
        eligible[set_idx] = False
        for match_idx, similarity in index.similar_to_member(set_idx, eligible):
            yield local_set.id, residents[match_idx].id, similarity


def _find_spanning_links(
    index: InvertedIndex, residents: list[_ShingleSet], visitors: Iterator[_ShingleSet]
) -> Iterator[_Link]:
    """Yield a spanning forest of the shard, then its probe links. Visited sets are masked so each is found once."""
    unvisited = np.ones(len(residents), bool)
    for root_idx, root_set in enumerate(residents):
        frontier = [root_idx] if unvisited[root_idx] else []
        unvisited[root_idx] = False
        while frontier:
            for match_idx, similarity in index.similar_to_member(
                frontier.pop(), unvisited
            ):
                unvisited[match_idx] = False
                frontier.append(match_idx)
                residents[match_idx] = residents[match_idx]._replace(
                    component=root_set.id
                )
                yield residents[match_idx].id, root_set.id, similarity
    yield from _find_probe_links(index, residents, visitors)


def _find_probe_links(
    index: InvertedIndex, residents: list[_ShingleSet], visitors: Iterator[_ShingleSet]
) -> Iterator[_Link]:
    """Yield one link from each probe set's component to every other component that contains a match."""
    components = np.array([local_set.component for local_set in residents])
    for probe in visitors:
        unlinked = components != probe.component
        while match := next(index.similar_to(probe.tokens, unlinked), None):
            match_idx, similarity = match
            unlinked &= components != components[match_idx]
            yield probe.component, residents[match_idx].component, similarity


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Uses bytes so that `lower` and `split` are ASCII-only."""
    characters = Sequences.of_characters(
        [b" ".join([b"", *text.lower().split()]).decode("latin-1") for text in texts]
    )
    words = characters.grouped(np.flatnonzero(characters.symbols == ord(" ")))
    sets = []
    for doc_words, shingles in zip(words.split(), words.grams(width).split()):
        if 0 < len(doc_words) < width:
            shingles = hash_pairs(doc_words, np.arange(len(doc_words))).sum(
                keepdims=True
            )
        shingles = np.sort(shingles.view(np.int64))
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return sets


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))


def _tokens(text_col: str, width: int) -> Column:
    return map_texts(
        text_col,
        lambda texts: _to_list_array(_shingle_sets(texts, width)),
        "array<bigint>",
    )


def _summarize_shingle_set(text_col: str, width: int, threshold: Threshold) -> Column:
    """Summarize a text's shingle set as (id, size, lowest): its hash, size and prefix for candidate filtering."""

    def summarize_batch(texts: list[bytes]) -> pa.Array:
        sets = _shingle_sets(texts, width)
        ids = np.array(
            [mix64(tokens.view(np.uint64)).sum() for tokens in sets], np.uint64
        ).view(np.int64)
        sizes = np.array([len(tokens) for tokens in sets], np.int64)
        prefixes = _to_list_array(
            [
                tokens[:length]
                for tokens, length in zip(sets, threshold.screening_length(sizes))
            ]
        )
        return pa.StructArray.from_arrays(
            [ids, sizes, prefixes], ["id", "size", "lowest"]
        )

    return map_texts(
        text_col, summarize_batch, "struct<id:bigint,size:bigint,lowest:array<bigint>>"
    )
