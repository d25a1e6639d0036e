"""Dashboard and census statistics. Each is a small aggregate computed in a single pass over the predictions."""

import itertools
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from scanward.functions import clock, labels
from scanward.functions.json_text import create_literal_df
from scanward.functions.numbers import percent
from scanward.functions.text import text_or_null
from scanward.operators.cases import (
    as_cases,
    case_level,
    is_open,
    get_timestamped_cases,
)
from scanward.operators.ordering import paginate
from scanward.workspace import materialize

ALL = "all"
RECENT_SECONDS = clock.DAY
RECENT_REPORT_ROWS = 100
TOP_DISEASES = 10


def explode_metric_items(
    cases: DataFrame, items: Mapping[str, Column], *extra_cols: Column
) -> DataFrame:
    """Explode each case into one (`metric`, `item`) row per metric, dropping null items."""
    pairs = [
        struct(lit(metric).alias("metric"), item.alias("item"))
        for metric, item in items.items()
    ]
    return cases.select(inline(array(*pairs)), *extra_cols).filter(
        col("item").isNotNull()
    )


def dashboard_items(recent_item: Column) -> dict[str, Column]:
    """Return the item expression for each dashboard metric.

    Failed predictions count toward a disease but not toward any of the five severity levels.
    """
    level = col("top_level")
    return {
        "total": lit(ALL),
        "recent": recent_item,
        "severity": when(level.isin(*labels.LEVELS), level.cast("string")),
        "disease": text_or_null(col("top_disease")),
    }


def sum_dashboard_counts(
    counts: DataFrame, level_metrics: Sequence[str] = ("severity",)
) -> DataFrame:
    """Sum `case_count` per metric and item, zero-filling the totals and every level of the `level_metrics`."""
    required_keys = [
        ("total", ALL),
        ("recent", ALL),
        *itertools.product(level_metrics, map(str, labels.LEVELS)),
    ]
    zero_counts = create_literal_df(
        counts.sparkSession,
        [
            {"metric": metric, "item": item, "case_count": 0}
            for metric, item in required_keys
        ],
        "metric string, item string, case_count bigint",
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("metric", "item")
        .agg(F.sum("case_count").alias("case_count"))
    )


def overall_statistics(
    predictions: DataFrame, *, as_of: datetime | None = None
) -> DataFrame:
    """Count cases overall, in the last 24 hours, and by the top finding's severity level and disease."""
    is_recent = col("created_at") >= clock.timestamp_literal(
        clock.to_epoch_seconds(as_of) - RECENT_SECONDS
    )
    items = dashboard_items(when(is_recent, ALL))
    return sum_dashboard_counts(
        explode_metric_items(as_cases(predictions), items, lit(1).alias("case_count"))
    )


def risk_statistics(predictions: DataFrame) -> DataFrame:
    """Build the statistics report, with a separate level for failed predictions and the percentage of high-risk cases.

    Unlike the dashboard, it reads only labels stored as arrays, and its 'recent' metric is the total count
    capped at the maximum page size for recent predictions.
    """
    is_array = col("label_state") == "array"
    items = {
        "total": lit(ALL),
        "severity": when(is_array, col("top_level").cast("string")),
        "disease": when(is_array, col("top_disease")),
    }
    is_high_risk = is_array & (col("top_level") >= labels.SEVERE_LEVEL)
    total_placeholder = create_literal_df(
        predictions.sparkSession,
        [{"metric": "total", "item": ALL}],
        "metric string, item string, high boolean",
    )
    counts = (
        explode_metric_items(as_cases(predictions), items, is_high_risk.alias("high"))
        .unionByName(total_placeholder)
        .groupBy("metric", "item")
        .agg(F.count("high").alias("cases"), count_if("high").alias("high"))
    )

    def build_report_row(
        metric: str | Column, count: Column, share: Column | None = None
    ) -> Column:
        share_pct = lit(share).cast("double").alias("share_pct")
        return struct(
            lit(metric).alias("metric"), "item", count.alias("case_count"), share_pct
        )

    case_count = col("cases")
    high_risk_count = col("high")
    summary_rows = array(
        build_report_row("total", case_count),
        build_report_row("recent", least(case_count, lit(RECENT_REPORT_ROWS))),
        build_report_row(
            "high_risk", high_risk_count, percent(high_risk_count, case_count)
        ),
    )
    report_rows = when(col("metric") == "total", summary_rows).otherwise(
        array(build_report_row(col("metric"), case_count))
    )
    return counts.select(inline(report_rows))


def dashboard_panels(statistics: DataFrame) -> DataFrame:
    """Build the four summary cards, severity pie chart and top diseases from batch or streaming statistics."""
    statistics = materialize(statistics)
    metric, item = col("metric"), col("item")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("case_count"))), lit(0))

    def count_at_levels(*levels: int) -> Column:
        return count_where((metric == "severity") & item.isin(*map(str, levels)))

    def build_slot(
        panel: str,
        position: int | Column,
        caption: str | Column,
        amount: Column,
        share=None,
    ) -> Column:
        return struct(
            lit(panel).alias("panel"),
            lit(position).alias("slot"),
            lit(caption).alias("caption"),
            amount.alias("amount"),
            lit(share).cast("int").alias("share_pct"),
        )

    cards = {
        "total": count_where(metric == "total"),
        "normal": count_at_levels(0),
        "severe": count_at_levels(*labels.LEVELS[labels.SEVERE_LEVEL :]),
        "diseases": count_if(metric == "disease"),
    }
    slots = [
        build_slot("card", position, *card)
        for position, card in enumerate(cards.items(), start=1)
    ]
    severity_total = count_at_levels(*labels.LEVELS)
    for level, name in enumerate(labels.DASHBOARD_LEVEL_NAMES):
        slots.append(
            build_slot(
                "pie",
                level + 1,
                name,
                count_at_levels(level),
                percent(count_at_levels(level), severity_total, 0),
            )
        )
    cards_and_pie = statistics.agg(array(*slots).alias("slots"))

    top_diseases = paginate(
        statistics.filter(metric == "disease"), [desc("case_count"), item], TOP_DISEASES
    )
    disease_slots = top_diseases.select(
        array(build_slot("top", col("row_no"), item, col("case_count"))).alias("slots")
    )
    return cards_and_pie.unionByName(disease_slots).select(inline("slots"))


def daily_census(predictions: DataFrame) -> DataFrame:
    """Count cases, examined cases and distinct patients per clinic day and level, zero-filling levels 0 to 4."""
    counts = struct(
        F.count("*").alias("case_count"),
        count_if(~is_open()).alias("examined_count"),
        count_distinct(text_or_null(col("patient_id"))).alias("patient_count"),
    )
    daily_counts = (
        get_timestamped_cases(predictions)
        .groupBy(
            clock.local_date(col("created_at")).alias("local_day"),
            case_level().alias("level"),
        )
        .agg(counts.alias("counts"))
        .groupBy("local_day")
        .agg(
            map_from_entries(collect_list(struct("level", "counts"))).alias("by_level"),
            F.sum("counts.case_count").alias("day_total"),
        )
    )
    output_levels = array_union(lit(list(labels.LEVELS)), map_keys("by_level"))
    level_counts = try_element_at("by_level", col("severity_level"))
    count_cols = ("case_count", "examined_count", "patient_count")
    zero_filled = daily_counts.withColumn(
        "severity_level", explode(output_levels)
    ).withColumns({name: coalesce(level_counts[name], lit(0)) for name in count_cols})
    share = percent(col("case_count"), col("day_total"))
    return zero_filled.select(
        "local_day", "severity_level", *count_cols, share.alias("share_pct")
    )
