import pytest

from scanward import cli
from scanward.sources.tables import Table, read_table


def run(spark, *argv: str) -> None:
    cli.run(spark, **vars(cli.build_parser().parse_args(argv)))


def test_plan_arguments_are_exposed_as_options(spark, folders, out):
    run(
        spark,
        "priority_worklist",
        folders["tiny"],
        "--limit",
        "3",
        "--as-of",
        "2024-02-01T07:00+07:00",
        "--save",
        out,
    )
    assert sorted(row.row_no for row in Table(spark, out).read().collect()) == [1, 2, 3]


def test_results_are_printed_by_default(spark, folders, capsys):
    run(spark, "overall_statistics", folders["tiny"], "--as-of", "now")
    assert "case_count" in capsys.readouterr().out


def test_import_files_loads_csv_into_table(spark, tmp_path, out):
    (tmp_path / "manifest.csv").write_text("Image Index,Follow-up #\na.png,1\n")
    run(spark, "import_files", out, "--manifest-csv", str(tmp_path / "manifest.csv"))
    assert read_table(spark, out, "manifest_lines").collect() == [(2, "a.png,1")]


def test_compact_is_noop_on_empty_directory(spark, tmp_path):
    run(spark, "compact", str(tmp_path), "--closed-before", "2024-01-30")
    assert not list(tmp_path.iterdir())


def test_invalid_argument_exits_with_error_message(spark, folders, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    with pytest.raises(SystemExit, match="2"):
        cli.main(["priority_worklist", folders["tiny"], "--limit", "0"])
    assert "limit must be a whole number between 1 and 500" in capsys.readouterr().err


def test_required_options_are_enforced():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["score_kafka_topic", "data"])


def test_default_option_values():
    parse = cli.build_parser().parse_args
    assert parse(["priority_worklist", "data"]).as_of is None
    assert parse(["recent_predictions", "data"]).skip == 0
    assert parse(["patient_directory", "data"]).pattern is None
    assert parse(["stream_dashboard_stats", "data"]).interval == "5 seconds"


def test_parses_names_topic_and_direction_options():
    parse = cli.build_parser().parse_args
    assert parse(["named_image_lookup", "data", "--names", "a.png", "b.png"]).names == [
        "a.png",
        "b.png",
    ]
    assert (
        parse(["manifest_feed", "data", "--topic", "kafka://host:1/scans"]).topic
        == "kafka://host:1/scans"
    )
    assert parse(["priority_summary", "data", "--direction", "asc"]).direction == "asc"
