"""CLI with one command per plan, plus maintenance commands. Keyword-only arguments are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from scanward.functions.clock import parse_day
from scanward.operators.scorers import NetworkScorer
from scanward.operators.scoring import DEFAULT_THRESHOLD
from scanward.plans import (
    examinations,
    images,
    intake,
    patients,
    predictions,
    scoring,
    statistics,
    store,
    streams,
    worklist,
)
from scanward.session import build_session
from scanward.sources import files
from scanward.sources.archive import Archive
from scanward.sources.image_folder import ImageFolder
from scanward.sources.image_store import ImageStore
from scanward.sources.tables import Table, write_table
from scanward.sources.topics import KafkaTopic
from scanward.streaming import upkeep

logger = logging.getLogger(__name__)

Command = Callable[..., DataFrame | None]

_PLAN_MODULES = (
    worklist,
    statistics,
    predictions,
    patients,
    examinations,
    store,
    images,
    scoring,
    intake,
    streams,
)


def import_files(
    spark: SparkSession,
    data_dir: str,
    *,
    image_folder: str | None = None,
    manifest_csv: str | None = None,
    caption_file: str | None = None,
    severity_csv: str | None = None,
) -> None:
    """Import raw files into the data folder. Images are added to the image store; other files overwrite their table."""
    if image_folder:
        ImageStore(spark, data_dir).take_over(
            ImageFolder(spark, image_folder).read(spark)
        )
    if manifest_csv:
        write_table(
            files.read_text_lines(spark, manifest_csv, header=True),
            data_dir,
            "manifest_lines",
        )
    if caption_file:
        write_table(
            files.read_text_lines(spark, caption_file), data_dir, "caption_lines"
        )
    if severity_csv:
        write_table(
            files.read_severity_csv(spark, severity_csv), data_dir, "severity_rules"
        )


def score_kafka_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    servers: str,
    topic: str,
    output_dir: str,
    image_folder: str | None = None,
    interval: str = "500 milliseconds",
) -> None:
    """Run the scoring stream on a Kafka topic until it is stopped."""
    source = KafkaTopic(spark, servers, topic)
    streams.stream_score_ingest(
        spark,
        data_dir,
        topic=source,
        image_folder=image_folder,
        output_dir=output_dir,
        interval=interval,
    )


def score_with_network(
    spark: SparkSession,
    data_dir: str,
    *,
    network: str,
    diseases: str,
    threshold: float = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Label every stored file with an ONNX model whose outputs correspond to the comma-separated diseases."""
    scorer = NetworkScorer.from_file(spark, network, diseases.split(","))
    return scoring.batch_score_images(
        spark, data_dir, threshold=threshold, scorer=scorer, output_dir=output_dir
    )


def compact(spark: SparkSession, data_dir: str, *, closed_before: str) -> None:
    """Compact small files in a streaming output folder's tables and closed daily archive partitions."""
    upkeep.compact_stream_tables(spark, data_dir)
    archive = Archive(spark, f"{data_dir}/archive")
    logger.info(
        "compacted %d days of the archive",
        len(archive.compact(parse_day(closed_before))),
    )
    for folder in archive.superseded_folders():
        logger.info("no longer read: %s", folder)


def get_commands() -> dict[str, Command]:
    plans = [
        func
        for module in _PLAN_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    ]
    return {
        func.__name__: func
        for func in (
            *plans,
            import_files,
            score_kafka_topic,
            score_with_network,
            compact,
        )
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scanward", description="Chest-imaging triage on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in get_commands().items():
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result there instead of printing",
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run(
    spark: SparkSession,
    command: str,
    data_dir: str,
    save: str | None,
    **options: object,
) -> None:
    result = get_commands()[command](spark, data_dir, **options)
    if result is not None and save:
        Table(spark, save).replace(result)
    elif result is not None:
        result.show(100, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("scanward").setLevel(logging.INFO)
    try:
        run(build_session(f"scanward {args.command}"), **vars(args))
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"scanward {args.command}: {error}\n")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a parameter of a supported type. Scorers, stores and sinks can only be passed from Python."""
    converters = {str: str, int: int, float: float, datetime: _moment}
    param_type = (get_args(parameter.annotation) or (parameter.annotation,))[0]
    flag = f"--{parameter.name.replace('_', '-')}"
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in converters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=converters[param_type],
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def _moment(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)
