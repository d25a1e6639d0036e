"""Mix sources to target weights using pivotal dependent rounding.

All documents in a source have the same expected copy count, which is usually fractional. Documents with fractional
counts are paired, and word quota is randomly transferred between them until one count is an integer (Deville and Tillé,
1998; Srinivasan, 2001). This preserves each document's expected copy count and the pair's total word count. Pairing
starts in the leaves of a tree, and each node passes its one remaining fractional document to the next level, so no
task has to process all of a large source.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from scanward.arguments import require_between
from scanward.llm.expressions import word_count
from scanward.llm.staging import ScratchSpace, broadcast_if_small, unique_column_name
from scanward.operators.ordering import with_row_numbers, scan_in_order
from scanward.workspace import materialize

_CANDIDATE_COLUMNS = ["source", "doc_id", "source_docs", "words", "copies"]


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = array(*map(lit, cycle))[((col("row_no") - 1) % len(cycle)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies, taken) for each row of `docs` (doc_id, source, text).

    Sizes are word counts. `budget` times the total word count is allocated across sources by `weights` (source,
    weight). Each target is capped at `most_copies` times the source size, and the excess is redistributed to the other
    sources by weight. A source's sampled word count is within half a document of its target. The result is
    deterministic and independent of partitioning. `fan_in` is the typical number of documents per tree node.

    Null sources and ids are treated as regular values. Multiple weights for a source are summed. Sources without a
    positive weight and documents without words get zero copies. Rows with the same source and id count as one document
    and get the same copy count. Documents are never truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    require_between("most_copies", most_copies, 1)
    require_between("fan_in", fan_in, 2)
    if not budget >= 0:
        raise ValueError(f"budget must not be negative, got {budget!r}")
    # Wrap the join keys in structs to make the joins null-safe.
    source_key = struct("source").alias("source")
    doc_key = struct("doc_id").alias("doc_id")
    with ScratchSpace(docs.sparkSession) as scratch:
        sizes = scratch.table(
            docs.select(source_key, doc_key, word_count("text").alias("size"))
        )
        weights = weights.filter("weight > 0").select(
            source_key, col("weight").cast("decimal(28,12)")
        )
        weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
        sources = sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_docs")
        )
        sources = scratch.table(sources.join(weights, "source", "left"))
        targets = scratch.side(_allocate_source_targets(sources, budget, most_copies))
        candidates = (
            sizes.groupBy("source", "doc_id")
            .agg(F.sum("size").alias("words"))
            .filter("words > 0")
            .join(targets, "source")
            .withColumn("copies", col("target") / col("source_size"))
        )
        max_docs = targets.agg(F.max("source_docs")).first()[0] or 0
        rounded = _round_in_tree(candidates, max_docs, fan_in, seed, scratch)
        return materialize(
            sizes.join(rounded, ["source", "doc_id"], "left")
            .join(targets, "source")
            .fillna({"copies": 0})
            .selectExpr(
                "doc_id.*",
                "source.*",
                "size",
                "source_size",
                "target",
                "copies",
                "copies * size AS taken",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to `plan`, adding or overwriting a 1-based `copy_no` column."""
    key_col = unique_column_name(docs, "planned")
    copies_col = unique_column_name(docs, "copies")
    key = struct("source", "doc_id")
    counts = materialize(
        plan.filter("copies > 0")
        .select(key.alias(key_col), col("copies").alias(copies_col))
        .distinct()
    )
    sampled = docs.join(broadcast_if_small(counts), key == col(key_col))
    return sampled.withColumn("copy_no", explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )


def _allocate_source_targets(
    sources: DataFrame, budget: float, most_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, subject to per-source caps, without iterating.

    Sources reach their caps in order of size-to-weight ratio. Assuming that only the sources before a given one are
    capped yields a lower bound on the words per unit of weight. The correct cutoff yields the maximum of these bounds.
    """
    ranked = scan_in_order(
        sources.withColumn(
            "room", try_divide(col("source_size").cast("double"), "weight")
        ),
        order=[asc_nulls_last("room"), "source"],
        running={
            "size_so_far": col("source_size"),
            "weight_so_far": zeroifnull("weight"),
        },
        totals={"all_size": col("source_size"), "all_weight": zeroifnull("weight")},
    )
    remaining_words = budget * col("all_size") - most_copies * (
        col("size_so_far") - col("source_size")
    )
    remaining_weight = (col("all_weight") - col("weight_so_far")).cast("double") + col(
        "weight"
    )
    words_per_weight = (
        ranked.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(
        most_copies * col("source_size"), words_per_weight * zeroifnull("weight")
    )
    return sources.select(
        "source", "source_size", "source_docs", target.cast("double").alias("target")
    )


def _round_in_tree(
    candidates: DataFrame, max_docs: int, fan_in: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return integer `copies` for each (source, doc_id).

    The one fractional count left at each source's root is rounded to the nearest integer.
    """
    is_rounded = col("copies") == floor("copies")
    candidates = candidates.select(_CANDIDATE_COLUMNS)
    rounded_dfs = []
    for level in itertools.count(1):
        doc_hash = xxhash64("source", "doc_id", lit(seed), lit(level))
        node = pmod(doc_hash, ceil(col("source_docs") / float(fan_in**level)))
        rand = pmod(xxhash64(doc_hash), lit(2**53)) / 2**53
        sorted_candidates = (
            candidates.withColumns({"node": node, "coin": rand})
            .repartition("source", "node")
            .sortWithinPartitions("source", "node", doc_hash, "doc_id")
        )
        result = scratch.table(
            sorted_candidates.mapInArrow(_round_within_nodes, candidates.schema)
        )
        if max_docs <= fan_in**level:
            break
        rounded_dfs.append(result.filter(is_rounded))
        candidates = result.filter(~is_rounded)
    for rounded_df in rounded_dfs:
        result = result.unionByName(rounded_df)
    return result.select(
        "source", "doc_id", F.round("copies").cast("int").alias("copies")
    )


@dataclass
class _RoundingCandidate:
    source: dict
    doc_id: dict
    source_docs: int
    words: int
    copies: float

    def spare_words(self) -> float:
        return (self.copies - math.floor(self.copies)) * self.words

    def missing_words(self) -> float:
        return (math.ceil(self.copies) - self.copies) * self.words


def _round_within_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round the copy counts of rows sorted by node, leaving at most one fractional count per node."""
    pivot = pivot_node = schema = None
    for batch in batches:
        schema, output = batch.select(_CANDIDATE_COLUMNS).schema, []
        for *fields, node, rand in zip(*batch.to_pydict().values()):
            candidate = _RoundingCandidate(*fields)
            if candidate.copies.is_integer():
                output.append(candidate)
            elif (
                pivot
                and pivot_node == (candidate.source, node)
                and not pivot.copies.is_integer()
            ):
                rounded, pivot = _round_pair(pivot, candidate, rand)
                output.append(rounded)
            else:
                output += [pivot] if pivot else []
                pivot = candidate
                pivot_node = (candidate.source, node)
        yield pa.RecordBatch.from_pylist(
            [vars(candidate) for candidate in output], schema
        )
    if pivot:
        yield pa.RecordBatch.from_pylist([vars(pivot)], schema)


def _round_pair(
    first: _RoundingCandidate, second: _RoundingCandidate, rand: float
) -> tuple[_RoundingCandidate, _RoundingCandidate]:
    """Transfer word quota until one candidate has an integer copy count, and return that candidate first.

    The direction is chosen at random so that the expected transfer is zero.
    """
    to_first = min(first.missing_words(), second.spare_words())
    to_second = min(second.missing_words(), first.spare_words())
    recipient, donor = (
        (first, second)
        if rand * (to_first + to_second) < to_second
        else (second, first)
    )
    deficit = recipient.missing_words()
    surplus = donor.spare_words()
    if deficit <= surplus:
        recipient.copies = float(math.ceil(recipient.copies))
        donor.copies = math.floor(donor.copies) + (surplus - deficit) / donor.words
        return recipient, donor
    donor.copies = float(math.floor(donor.copies))
    recipient.copies = (
        math.ceil(recipient.copies) - (deficit - surplus) / recipient.words
    )
    return donor, recipient
