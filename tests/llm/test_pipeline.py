import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scanward.sources.tables import read_table
from tests.llm.corpus import make_documents, with_conflicting_columns, words
from tests.support.compare import read_table_rows


def test_pipeline_chains_stages_and_resumes_from_existing_output(
    spark, folders, tmp_path
):
    rng = random.Random(18)
    sample_dir = folders["sample"]
    docs = read_table_rows(sample_dir, "documents")
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    benchmark_items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    # Wrap one synthetic text at two widths. The copies share no lines, so only the document-level join detects them.
    high_quality_words = [
        word
        for row in docs
        if labels.get(row["doc_id"]) == 1
        for word in row["text"].split()
    ]
    duplicate_words = rng.sample(high_quality_words, 400) + words(rng, 1)
    wrapped_texts = [
        "\n".join(
            " ".join(duplicate_words[start : start + width])
            for start in range(0, len(duplicate_words), width)
        )
        for width in (23, 71)
    ]
    # A near-duplicate with a different last line; line deduplication retains only that line.
    near_duplicate = (
        wrapped_texts[0].rpartition("\n")[0]
        + "\n"
        + " ".join(rng.sample(high_quality_words, 10))
    )
    edge_case_rows = [
        (5_001, wrapped_texts[0]),
        (5_001, wrapped_texts[0]),
        (5_002, wrapped_texts[1]),
        (5_003, None),
        (None, ""),
        (5_004, near_duplicate),
    ]
    stored_docs = read_table(spark, sample_dir, "documents")
    edge_case_docs = spark.createDataFrame(edge_case_rows, "doc_id bigint, text string")
    corpus = with_conflicting_columns(
        stored_docs.unionByName(edge_case_docs, allowMissingColumns=True)
    )
    corpus.write.parquet(f"{tmp_path}/in/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, sample_dir, name).write.parquet(
            f"{tmp_path}/in/{name}.parquet"
        )

    mix = corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    stage_outputs = [
        read_table(spark, f"{tmp_path}/out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus.columns for df in stage_outputs)
    high_quality, line_deduped, doc_deduped, decontaminated = [
        {row.doc_id: row.text or "" for row in df.collect()} for df in stage_outputs
    ]
    assert (
        high_quality.keys()
        > line_deduped.keys()
        > doc_deduped.keys()
        > decontaminated.keys()
    )
    assert sum(
        (doc_id in high_quality) == quality for doc_id, quality in labels.items()
    ) >= 0.98 * len(labels)
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert (
        len(lines) == len(set(lines))
        and stage_outputs[1].filter("n_chars != length(text)").isEmpty()
    )
    assert 5_002 in line_deduped and len(line_deduped[5_004].split()) == 10
    assert [
        row.doc_id
        for row in stage_outputs[2].filter("doc_id IN (5001, 5002, 5004)").collect()
    ] == [5_001]
    assert not any(
        item in text for text in decontaminated.values() for item in benchmark_items
    )
    assert all(
        any(
            item[:25] in high_quality[i] or item[-25:] in high_quality[i]
            for item in benchmark_items
        )
        for i in doc_deduped.keys() - decontaminated.keys()
    )
    assert {row.doc_id for row in mix.collect()} <= decontaminated.keys() and mix.agg(
        F.max("copy_no")
    ).first()[0] == 2
    mix_word_count = sum(len(row.text.split()) for row in mix.collect())
    assert mix_word_count == pytest.approx(
        1.5 * sum(len(text.split()) for text in decontaminated.values()), rel=0.03
    )

    (tmp_path / "out" / "mixing.parquet").rename(tmp_path / "first mix")
    first_run_files = set(stage_outputs[-1].inputFiles())
    resumed_mix = corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sum(len(row.text.split()) for row in resumed_mix.collect()) == mix_word_count
    assert (
        set(read_table(spark, f"{tmp_path}/out", "decontamination").inputFiles())
        == first_run_files
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_stage_handles_edge_case_rows_and_stored_ids_with_new_text(
    spark, folders, name, stage
):
    rng = random.Random(19)
    stored_docs = read_table(spark, folders["tiny"], "documents")
    nonblank_rows = [
        (row["doc_id"], " ".join(words(rng, 9)))
        for row in read_table_rows(folders["tiny"], "documents")
    ]
    nonblank_rows += [(None, "without an id"), (10_001, " ".join(words(rng, 60_000)))]
    blank_rows = [(10_002, None), (10_003, ""), (10_004, " \n")]
    docs = stored_docs.limit(0).unionByName(
        make_documents(spark, nonblank_rows + blank_rows), allowMissingColumns=True
    )
    output_rows = {
        (row.doc_id, row.text)
        for row in stage(
            spark, with_conflicting_columns(docs), folders["tiny"]
        ).collect()
    }
    assert output_rows == set(
        nonblank_rows if name == "mixing" else nonblank_rows + blank_rows
    )


def test_all_stages_handle_empty_corpus(spark, folders):
    docs = read_table(spark, folders["tiny"], "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folders["tiny"])
        assert docs.collect() == []
