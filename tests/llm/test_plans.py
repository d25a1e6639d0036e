"""Compare reports with row-by-row reference implementations, using production settings and the sample corpus."""

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import pytest

from scanward.llm import plans
from tests.llm.corpus import are_similar, shingle_set
from tests.llm.test_minhash_dedup import brute_force_duplicate_groups
from tests.llm.test_mixing import compute_capped_targets
from tests.llm.test_personal_data import find_seed_spans
from tests.llm.test_secret_scan import known_formats
from tests.support.compare import read_table_rows


@pytest.fixture(scope="module")
def corpus_dir(folders) -> str:
    return folders["sample"]


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_table_rows(corpus_dir, "documents")
        )
    )


def span_summary(doc_id: int, spans: list[tuple], kinds: tuple[str, ...]) -> tuple:
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = Counter(kind for kind, _, _ in spans)
    return (
        doc_id,
        *[counts[kind] for kind in kinds],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_near_duplicates(spark, corpus_dir, texts):
    shingles = {
        doc_id: shingle_set(text.encode().lower().split(), 4)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in itertools.combinations(
        sorted(shingles, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        if len(shingles[left_id]) >= 0.8 * len(shingles[right_id]) and are_similar(
            shingles[left_id], shingles[right_id], 85
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    expected = [
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts
    ]
    assert sorted(plans.near_duplicates(spark, corpus_dir).collect()) == expected


def test_minhash_duplicates(spark, corpus_dir, texts):
    assert sorted(
        plans.minhash_duplicates(spark, corpus_dir).collect()
    ) == brute_force_duplicate_groups(texts, 2, 80)


def test_deduplicated_lines(spark, corpus_dir, texts):
    inverted_index, expected = defaultdict(set), []
    for doc_id, text in texts.items():
        retained_lines = []
        for line in text.split("\n"):
            shingles = shingle_set(line.lower().encode().split(), 5)
            candidates = set().union(*(inverted_index[shingle] for shingle in shingles))
            retained_lines += (
                []
                if any(are_similar(shingles, candidate, 80) for candidate in candidates)
                else [line]
            )
            for shingle in shingles:
                inverted_index[shingle].add(shingles)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert (
        sorted(plans.deduplicated_lines(spark, corpus_dir).fillna("").collect())
        == expected
    )


def test_url_rules_take_precedence_and_model_is_accurate_on_held_out_pages(
    spark, corpus_dir
):
    verdicts = {
        row.page_id: row for row in plans.url_verdicts(spark, corpus_dir).collect()
    }
    is_correct = []
    for page in read_table_rows(corpus_dir, "pages"):
        row, (host, path) = (
            verdicts[page["page_id"]],
            re.search("://([^/?#]*)([^?#]*)", page["url"] or "://").groups(),
        )
        host_rules = [
            rule for rule in plans.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row[1:5] == (
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else model_verdict,
        )
        if zlib.crc32(str(page["page_id"]).encode()) % 5 == 0 and (
            lang_match := re.search(r'lang="(\w+)', page["html"])
        ):
            is_correct.append(
                (model_verdict == "allow") == (lang_match[1] in plans.TARGET_LANGUAGES)
            )
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_source_mix(spark, corpus_dir, texts):
    rows = plans.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    sources = sorted(
        {row.source for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sources
    }
    targets = compute_capped_targets(
        sizes,
        dict(zip(sources, itertools.cycle((5, 2, 1)))),
        1.5 * sum(sizes.values()),
        2,
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_quality_scores_are_accurate_on_held_out_labels(spark, corpus_dir, texts):
    rows = {
        row.doc_id: row for row in plans.quality_scores(spark, corpus_dir).collect()
    }
    assert {i: row.held_out for i, row in rows.items()} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(corpus_dir, "labels")
        if row["quality"] is not None
    }
    is_correct = [
        rows[doc_id].predicted == label
        for doc_id, label in labels.items()
        if rows[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_personal_data_report(spark, corpus_dir, texts):
    expected = [
        span_summary(i, find_seed_spans(text), ("email", "ip", "card", "phone"))
        for i, text in texts.items()
    ]
    assert (
        sorted(plans.personal_data_report(spark, corpus_dir).drop("spans").collect())
        == expected
    )


def test_secret_report(spark, corpus_dir, texts):
    expected = [
        span_summary(i, known_formats(text), ("assign", "access", "hex"))
        for i, text in texts.items()
    ]
    assert (
        sorted(plans.secret_report(spark, corpus_dir).drop("spans").collect())
        == expected
    )


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, corpus_dir, texts
):
    benchmark_items = [row["text"] for row in read_table_rows(corpus_dir, "benchmark")]
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert (
        sorted(
            plans.contamination_report(spark, corpus_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
