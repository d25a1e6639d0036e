"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never grows. Each edge is stored as (`node`, `parent`), where `parent` is the smaller endpoint.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from scanward.operators.skew import salted_join
from scanward.workspace import materialize

EDGES_PER_PORTION = 500_000


def connected_components(edges: DataFrame, edge_count: int | None = None) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted. Pass `edge_count` if it is known: edges are then coalesced into a full
    chunk per task, which saves iterations when there are many more partitions than chunks.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    num_partitions = edge_count and math.ceil(edge_count / EDGES_PER_PORTION)
    edges = _contract_locally(edges.filter("node != parent"), num_partitions)
    while not _is_star_forest(edges):
        edges = _contract_locally(
            _small_star(_contract_locally(_large_star(edges), num_partitions)),
            num_partitions,
        )
    return edges.distinct().withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, "parent", spread_by="node")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, _get_min_parents(edges), "node", spread_by="parent", how="inner"
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node points to exactly one root, treating each parent as pointing to itself."""
    with_self_loops = edges.unionByName(edges.withColumn("node", col("parent")))
    return (
        with_self_loops.groupBy("node")
        .agg(expr("min(parent) < max(parent) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_locally(edges: DataFrame, num_partitions: int | None) -> DataFrame:
    """Contract each partition's edges into stars, in bounded chunks, to reduce the number of iterations."""
    edges = (
        edges.distinct().coalesce(num_partitions)
        if num_partitions
        else edges.distinct()
    )
    return materialize(edges.mapInArrow(_contract_chunks, edges.schema))


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_PORTION:
            yield _contract_to_stars(chunk)
            chunk = []
    if chunk:
        yield _contract_to_stars(chunk)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each tree to its smallest neighbouring root and compress paths, until no edge connects two trees."""
    endpoints = pa.concat_arrays(
        [batch.column(index) for index in (0, 1) for batch in batches]
    )
    node_ids = endpoints.unique().sort()
    endpoint_indices = pc.index_in(endpoints, node_ids).to_numpy().reshape(2, -1)
    root = np.arange(len(node_ids))
    while ((root_pairs := root[endpoint_indices])[0] != root_pairs[1]).any():
        np.minimum.at(root, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.RecordBatch.from_arrays(
        [node_ids.take(children), node_ids.take(root[children])],
        schema=batches[0].schema,
    )
