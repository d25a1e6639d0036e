"""Reports that run the corpus operators on a data directory with production settings.

The directory contains the tables `documents` (doc_id, text, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    count,
    crc32,
    expr,
    format_string,
    get,
    isnotnull,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from scanward.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    minhash_dedup,
    mixing,
    periodic_runs,
    personal_data,
    quality,
    secret_scan,
    url_filter,
)
from scanward.llm.expressions import null_to_empty, spans_as_text
from scanward.sources.tables import read_table

HOLD_OUT_FOLDS = 5
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TARGET_LANGUAGES = ("en", "fr")
URL_RULES = (
    url_filter.UrlRule(url_filter.BLOCK, "net", "/"),
    url_filter.UrlRule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.UrlRule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.UrlRule(url_filter.ALLOW, "org", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85 on 4-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with MinHash (threshold 0.8, 2-word shingles) and flag the documents to keep."""
    return minhash_dedup.minhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and return each document's text and removed line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = line_dedup.mark_repeated_lines(docs)
    return marked.select(
        "doc_id",
        line_dedup.drop_lines("text", "repeated_lines").alias("text"),
        size("repeated_lines").cast("long").alias("n_removed_lines"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max(struct("similarity", "item_id")).alias("best"),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on `labelled` (url, blocked).

    If `labelled` is omitted, the model is trained on a sample of pages outside the holdout set, labelled by language.
    """
    pages = read_table(spark, data_dir, "pages")
    if labelled is None:
        labelled = url_filter.label_by_language(
            pages.filter(~is_held_out("page_id")), TARGET_LANGUAGES
        )
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    plan = production_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, production_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all personal data spans per document, with counts and a digest for the well-formed identifiers."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _span_report(detections, [rule.kind for rule in personal_data.SEED_RULES])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest for secrets in known formats."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(
        detections, [secret_format.kind for secret_format in secret_scan.FORMATS]
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repetitive run, and digests of its runs and collapsed text.

    Ties for the most repetitive run are broken by earliest start, then shortest period.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = trim(
        regexp_replace(null_to_empty("collapsed"), r"[\x09-\x0D]\s*|\x20\s+", " ")
    )
    top_run = aggregate("runs", get("runs", 0), pick_more_repetitive)
    return (
        periodic_runs.find_runs(docs.select("doc_id", "text"))
        .withColumn("top", top_run)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "top.*",
            expr("1000 * top.length DIV top.period").alias("exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2(normalized_text, 256).alias("collapsed_sha256"),
        )
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row's id falls in the 20% holdout set used to measure accuracy."""
    return crc32(col(id_column).cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0


def production_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return quality.train_quality_model(docs, train_labels)


def production_mix(docs: DataFrame) -> DataFrame:
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mixing.plan_mix(docs, weights, budget=MIX_BUDGET, most_copies=MAX_COPIES)


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return detections.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(spans_as_text(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        spans_as_text(col("spans")).alias("spans"),
    )
