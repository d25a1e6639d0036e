"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col, isnotnull

from scanward import workspace
from scanward.operators import decoding, search
from scanward.plans import images, scoring, statistics, worked_example
from scanward.sources.tables import read_table


@pytest.fixture
def explained(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (worked_example.priority_worklist, 0),
        (worked_example.priority_worklist_by_dates, 0),
        (worked_example.priority_summary, 1),
        (worked_example.worklist_snapshots, 2),
        (statistics.overall_statistics, 1),
        (statistics.risk_statistics, 1),
        (statistics.disease_by_age_sex, 2),
        (statistics.approx_wait_percentiles, 1),
        (worked_example.backlog_by_hour, 2),
    ],
)
def test_reports_scan_and_parse_once_inside_the_jvm(
    spark, folders, explained, plan, shuffles
):
    plan_text = explained(plan(spark, folders["tiny"]))
    assert (
        plan_text.count("FileScan"),
        plan_text.count("from_json("),
        plan_text.count("Exchange "),
    ) == (1, 1, shuffles)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text)


def test_worklist_uses_top_k_with_predicate_pushdown_and_column_pruning(
    spark, folders, explained
):
    plan_text = explained(
        worked_example.priority_worklist_by_dates(spark, folders["tiny"]), "formatted"
    )
    assert "TakeOrderedAndProject" in plan_text
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(prediction_id.*LessThan\(prediction_id",
        plan_text,
    )
    assert (
        "ReadSchema: struct<prediction_id:string,predicted_label:string,examined:boolean>"
        in plan_text
    )


def test_image_name_filter_is_pushed_down(spark, folders, explained):
    matches_df = search.find_by_images(
        read_table(spark, folders["tiny"], "predictions"), ["a.png", "b.png"]
    )
    assert re.search(
        r"PushedFilters: .*In\(image_index, \[a.png,b.png\]",
        explained(matches_df, "formatted"),
    )


@pytest.mark.parametrize("plan", [images.image_scan, scoring.class_probabilities])
def test_image_store_with_enough_splits_is_decoded_without_shuffle(
    spark, folders, explained, setting, monkeypatch, plan
):
    monkeypatch.setattr(
        decoding,
        "materialize_counting",
        lambda df, **conditions: (df, dict.fromkeys(conditions, 0)),
    )
    setting("spark.sql.files.maxPartitionBytes", 2000)
    plan_text = explained(plan(spark, folders["tiny"]))
    assert plan_text.count("MapInArrow") == 1
    assert "hashpartitioning" not in plan_text


def test_materialize_counting_observes_counts_without_projection(
    spark, explained, monkeypatch
):
    plans = []

    def capture_plan(df, materialize=workspace.materialize):
        plans.append(explained(df))
        return materialize(df)

    monkeypatch.setattr(workspace, "materialize", capture_plan)
    input_df = spark.createDataFrame(
        [("a", True), ("a", True), (None, False), ("", None)],
        "path string, is_left boolean",
    )
    conditions = {"named": isnotnull("path"), "left": col("is_left")}
    materialized_df, counts = workspace.materialize_counting(input_df, **conditions)
    assert (materialized_df.collect(), counts) == (
        input_df.collect(),
        {"named": 3, "left": 2},
    )
    assert workspace.materialize_counting(input_df.filter("path = 'b'"), **conditions)[
        1
    ] == {"named": 0, "left": 0}
    assert "CollectMetrics" in plans[0] and "Project" not in plans[0]
