import itertools
import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from scanward import workspace
from scanward.operators import bounded, narrowing
from scanward.sources import files
from scanward.sources.filesystem import Folder
from scanward.sources.image_store import ImageStore
from scanward.sources.tables import Table, read_table
from scanward.streaming.keyed import UpsertTable
from tests.support.awkward import make_timestamp
from tests.support.compare import assert_same_rows, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), KEY_VALUE_SCHEMA
    )


def content(table: Table | UpsertTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def crash(*_):
    raise OSError("staged crash")


def test_tagged_append_is_idempotent(spark, pairs, out):
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    assert content(table) == []
    table.append(pairs(a=1), "batch-1")
    assert table.append(pairs(a=2), "batch-1").first().value == 1
    table.append(pairs(b=3), "1")
    assert (
        content(table)
        == sorted(spark.read.parquet(out).drop("batch").collect())
        == [("a", 1), ("b", 3)]
    )


def test_append_does_not_list_other_batches(spark, pairs, out, monkeypatch):
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    patterns = []
    table.append(pairs(a=1))

    def glob_spy(folder: Folder, pattern: str, original_glob=Folder._glob):
        patterns.append(pattern)
        return original_glob(folder, pattern)

    monkeypatch.setattr(Folder, "_glob", glob_spy)
    assert len(table.append(pairs(b=2).coalesce(1), "second").inputFiles()) == 1
    assert patterns and not any("*" in pattern for pattern in patterns)


def test_failed_write_is_not_visible_to_readers(spark, pairs, out, monkeypatch):
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "rename", crash)
        table.append(pairs(a=1), "batch")
    assert content(table) == []
    table.append(pairs(a=1), "batch")
    assert content(table) == [("a", 1)]


def test_upsert_table_returns_latest_rows_before_and_after_compaction(
    spark, pairs, out
):
    table = UpsertTable(spark, out, "state", KEY_VALUE_SCHEMA, key=["key"])
    table.append(pairs(a=1, b=1), "second")
    table.append(pairs(a=None), "first")
    table.compact()
    assert not any("batch=" in file for file in table.read().inputFiles())
    table.append(pairs(a=9), "first")
    table.append(pairs(b=2))
    assert content(table) == [("a", None), ("b", 2)]
    table.compact()
    assert content(table) == [("a", None), ("b", 2)]


def test_replaced_table_allows_self_overwrite_but_rejects_append_and_stream(
    spark, pairs, out
):
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    table.replace(pairs(a=None, b=2))
    table.replace(table.read().filter("value IS NOT NULL"))
    assert content(table) == [("b", 2)]
    with pytest.raises(ValueError, match="another writer"):
        table.append(pairs(c=3))
    with pytest.raises(ValueError, match="cannot be followed"):
        table.stream()


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_missing_rows(spark, pairs, out, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", broadcast_bytes)
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    table.append(pairs(a=1))
    assert_same_rows(table.missing(pairs(a=2, b=2), "key"), pairs(b=2))


def test_externally_written_table_is_read_only(spark, pairs, out):
    pairs(a=1).write.parquet(out)
    table = Table(spark, out, KEY_VALUE_SCHEMA)
    with pytest.raises(ValueError, match="another writer"):
        table.replace(pairs(b=2))
    assert content(table) == [("a", 1)]


def test_missing_input_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        read_table(spark, out, "predictions")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.resolve_output_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.resolve_output_dir(configured_session).startswith(
        "hdfs:///shared/scanward-run-"
    )


def list_partition_files(archive_dir: str) -> dict[str, set[str]]:
    return {
        partition.name[-2:]: {file.name for file in partition.glob("*.parquet")}
        for partition in Path(archive_dir).glob("ingest_date=*")
    }


@pytest.mark.parametrize("listed", [20_000, 100])
def test_bytes_read_scale_with_batch_size_not_image_store_size(
    spark, out, monkeypatch, listed
):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    monkeypatch.setattr(narrowing, "MOST_LISTED_KEYS", listed)
    paths = [f"/images/batch_{i // 100:02}/{i:04}.png" for i in range(4_000)]
    shuffled_rows = [
        (path, random.randbytes(12_000))
        for path in random.Random(0).sample(paths, len(paths))
    ]
    store = ImageStore(spark, out)
    store.land(
        spark.createDataFrame(
            shuffled_rows, "file_path string, file_bytes binary"
        ).coalesce(1)
    )
    keys_df = spark.createDataFrame(
        [(path,) for path in [paths[0], *paths[-250:]]], "file_path string"
    )

    # Vectored reads bypass the file system's counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", False)
    try:
        bytes_before = get_bytes_read()
        assert (
            len(
                narrowing.KeyFilter(keys_df, "file_path").narrow(store.read()).collect()
            )
            == 251
        )
        assert 251 * 12_000 < get_bytes_read() - bytes_before < 3 * 251 * 12_000
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def make_keyed_messages(spark, *keys: str):
    rows = [(key, make_timestamp(1), f"about {key}") for key in keys]
    return spark.createDataFrame(
        rows, "message_key string, published_at timestamp, payload string"
    )


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 400)
    lines = [f"line {i * 7919 % 1000}" for i in range(300)] + ["header"]
    for file_name, file_lines in (("a.csv", lines[:100]), ("b.csv", lines[100:])):
        (tmp_path / file_name).write_text("\n".join(["header", *file_lines]))
    lines_df = files.read_text_lines(spark, str(tmp_path), header=True).orderBy(
        "line_no"
    )
    assert [row.line_text for row in lines_df.collect()] == lines


def test_severity_csv(spark, tmp_path):
    path = tmp_path / "severity.csv"
    path.write_text(
        'Name,Level,Grade,Text\nAlpha,1,Nhẹ,\n\nAlpha,4,Rất nặng,"a, ""b"""\n',
        encoding="utf-8",
    )
    rules = sorted(files.read_severity_csv(spark, str(path)).collect())
    assert rules == [
        (2, "Alpha", 1, "Nhẹ", None),
        (4, "Alpha", 4, "Rất nặng", 'a, "b"'),
    ]


def test_read_json_lines_infers_schema(spark, tmp_path):
    (tmp_path / "captions.json").write_text(
        json.dumps({"image_id": 7, "caption": "clear"}) + "\n{cut"
    )
    assert collect_rows(files.read_json_lines(spark, str(tmp_path))) == [
        {"caption": "clear", "image_id": 7, "unparsed_line": None},
        {"caption": None, "image_id": None, "unparsed_line": "{cut"},
    ]
