"""Build a training mix from raw documents in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

The data folder contains the `documents`, `labels` and `benchmark` tables. Each stage consumes the full output of the
previous one, and its result is written to Parquet and read back. Every stage processes texts of any length without
truncation, passes extra columns through and accepts an empty table.

Line deduplication removes the shared lines that identify a near-duplicate and may break up leaked benchmark text.
The next two stages therefore check both the current and the original text of each document.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    length,
    regexp_extract,
    split,
    xxhash64,
)

from scanward.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    plans,
    quality,
)
from scanward.llm.expressions import hash_words
from scanward.llm.staging import broadcast_if_small, unique_column_name
from scanward.session import build_session
from scanward.sources.filesystem import Folder, escape_glob
from scanward.sources.tables import read_table
from scanward.workspace import materialize, resolve_output_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on `labels`. Null text counts as empty; without labels, all rows are kept."""
    model = plans.production_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.keep_high_quality_documents(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update `n_chars`. Drop documents that lose all their words; keep those that had none."""
    deduped_df = line_dedup.remove_repeated_lines(docs, drop_emptied=True)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and drop duplicate rows. Texts without words are kept."""
    groups = jaccard_join.near_duplicate_groups(
        _get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    return jaccard_join.keep_one_per_group(
        _exclude_doc_ids(docs, groups.filter("doc_id != component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    originals = _get_original_texts(
        docs, read_table(spark, sf_dir, "documents"), only_changed=True
    )
    leaks = decontamination.find_leaks(originals, benchmark)
    return decontamination.drop_contaminated(_exclude_doc_ids(docs, leaks), benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample zero to two copies of each document, numbered by `copy_no`. Texts without words are excluded."""
    return mixing.apply_mix(docs, plans.production_mix(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents` and return the training mix.

    Each stage's table is published to `output_dir` once it is fully written. Rerunning an interrupted pipeline
    with the same folder resumes from the first missing table.
    """
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.has(table := f"{name}.parquet"):
            staging_path = f"_staging/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{staging_path}")
            folder.rename(staging_path, table)
        docs = spark.read.parquet(escape_glob(f"{folder.path}/{table}"))
    return docs


def _get_original_texts(
    docs: DataFrame, originals: DataFrame, *, only_changed: bool = False
) -> DataFrame:
    """Return (doc_id, text) of the `originals` that match a document's id and contain its first non-blank line."""
    first_line = regexp_extract("text", r"(?dm)^[\x20\x09\x0B-\x0D]*+[^\n]+", 0)
    keys_df = docs.select("doc_id", xxhash64(first_line), xxhash64("text")).toDF(
        "id", "line", "now"
    )
    join_cond = (col("doc_id") == col("id")) & array_contains(
        hash_words(split("text", "\n")), col("line")
    )
    if only_changed:
        join_cond &= xxhash64("text") != col("now")
    return originals.select("doc_id", "text").join(
        broadcast_if_small(materialize(keys_df)), join_cond, "left_semi"
    )


def _exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    join_key = unique_column_name(docs, "unwanted_id")
    excluded_ids = broadcast_if_small(excluded_df.select(col("doc_id").alias(join_key)))
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    print(
        run(
            build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir
        ).count(),
        "documents in the mix",
    )
