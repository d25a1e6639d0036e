"""Tests comparing the skew-safe operators with their built-in Spark equivalents."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from scanward.operators import bounded, components
from scanward.operators.components import connected_components
from scanward.operators.ordering import with_row_numbers, paginate, scan_in_order
from scanward.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    broadcast_or_salted_join,
)
from scanward.sources.tables import Table
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the keys are 'hot', a third are null, and every seventh value is null."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "IF(id % 7 = 0, NULL, id % 5) AS value",
    )


def test_with_row_numbers_matches_global_window(rows):
    order = [desc("value"), asc("id")]
    expected_df = rows.withColumns(
        {"row_no": row_number().over(Window.orderBy(*order)), "total": lit(6000)}
    )
    assert_same_rows(with_row_numbers(rows, order), expected_df)
    assert with_row_numbers(rows.filter("id < 0"), order).isEmpty()


@pytest.mark.parametrize("sliced", ["all", "hot", "none"])
def test_scan_in_order_matches_window_functions(rows, sliced):
    hot_keys = {
        "all": None,
        "hot": find_hot_keys(rows, "key"),
        "none": HotKeys("key", {}),
    }[sliced]
    window = Window.partitionBy("key").orderBy(desc("id"))
    count_col = col("id") % 4
    sparse_col = when(col("value") == 1, col("id"))
    scanned_df = scan_in_order(
        rows,
        group=["key"],
        order=[desc("id")],
        running={"so_far": count_col},
        totals={"overall": count_col},
        previous={"before": sparse_col},
        hot=hot_keys,
    )
    expected_df = rows.withColumns(
        {
            "so_far": F.sum(count_col).over(window),
            "overall": F.sum(count_col).over(Window.partitionBy("key")),
            "before": lag(sparse_col).over(window),
        }
    )
    assert_same_rows(scanned_df, expected_df)


@pytest.mark.parametrize("group", [[], ["key"]])
@pytest.mark.parametrize("skip", [0, 7, 1500, 10_000])
def test_paginate_matches_row_number_filter(rows, group, skip):
    numbered_df = rows.withColumn(
        "row_no", row_number().over(Window.partitionBy(*group).orderBy("id"))
    )
    assert_same_rows(
        paginate(rows, ["id"], 5, skip, group),
        numbered_df.filter(col("row_no").between(skip + 1, skip + 5)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(spark, rows, monkeypatch, how):
    dimension_df = spark.createDataFrame(
        [("hot", 1), ("7", 2), ("unused", 3), (None, 4)], "key string, extra int"
    )
    expected_df = rows.join(dimension_df, "key", how)
    assert_same_rows(
        salted_join(rows, dimension_df, "key", spread_by="id", how=how), expected_df
    )
    assert_same_rows(
        broadcast_or_salted_join(rows, dimension_df, "key", spread_by="id", how=how),
        expected_df,
    )
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    assert_same_rows(
        broadcast_or_salted_join(rows, dimension_df, "key", spread_by="id", how=how),
        expected_df,
    )


def test_hot_keys_are_split_across_partitions(rows, setting):
    setting("spark.sql.shuffle.partitions", 16)
    hot_keys = find_hot_keys(rows, "key")
    assert len(hot_keys.pieces_by_hash) == 2
    joined_df = salted_join(
        rows, rows.groupBy("key").agg(count("*").alias("n")), "key", spread_by="id"
    )
    scanned_df = scan_in_order(
        rows, group=["key"], order=["id"], running={"n": lit(1)}, hot=hot_keys
    )
    for result_df in (joined_df, scanned_df):
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*").alias("rows"), F.max("n"))
            .collect()
        )
        assert max(stats.rows for stats in partition_stats) < 2000


def test_find_hot_keys_is_deterministic(rows, setting):
    setting("spark.sql.shuffle.partitions", 50)
    first, *others = [find_hot_keys(rows, "key") for _ in range(10)]
    assert first and others == [first] * 9


@pytest.mark.parametrize("partitions", [3, 4, 8])
def test_each_salt_bucket_of_large_row_gets_its_own_partition(
    spark, rows, setting, partitions
):
    setting("spark.sql.shuffle.partitions", partitions)
    files_df = spark.createDataFrame([("hot", b"bytes")], "key string, content binary")
    hot_keys = HotKeys("key", {files_df.select(xxhash64("key")).first()[0]: 3})
    joined_df = salted_join(
        rows, files_df, "key", spread_by="id", how="inner", hot=hot_keys, heavy=True
    )
    partition_ids = joined_df.select(spark_partition_id()).collect()
    assert (len(partition_ids), len(set(partition_ids))) == (2000, 3)


@pytest.mark.parametrize("partitions", [3, 4, 8])
def test_aqe_does_not_coalesce_large_row_replicas_into_one_partition(
    spark, rows, setting, partitions
):
    setting("spark.sql.shuffle.partitions", partitions)
    setting("spark.sql.adaptive.coalescePartitions.enabled", True)
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    files_df = spark.createDataFrame([("hot", b"bytes")], "key string, content binary")
    joined_df = salted_join(
        rows.coalesce(1), files_df, "key", spread_by="id", how="inner", heavy=True
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_row_numbers_and_table_writes_are_correct_after_task_retries(spark, rows, out):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged loss of a task")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    written_df = Table(spark, out).append(
        inject_task_failures(with_row_numbers(inject_task_failures(rows), ["id"]))
    )
    assert sorted(written_df.select("id", "row_no").collect()) == [
        (n, n + 1) for n in range(6000)
    ]


def test_collect_at_most_raises_instead_of_truncating(rows):
    with pytest.raises(ValueError, match="at most 10 things"):
        bounded.collect_at_most(rows, 10, "things")


def test_connected_components_of_long_chains_and_large_star(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_PORTION", 50)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(0)
    nodes = rng.sample(range(2000), 2000)
    chains = [nodes[:300], nodes[300:302], nodes[302:400]]
    star = nodes[400:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (max(star), node) for node in star
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)) + edges[:10], "a int, b int"
    )
    expected = [
        {"node": node, "root": min(component)}
        for component in (*chains, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)
