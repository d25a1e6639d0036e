"""Readers that load the clinic's flat files into the tables that the jobs expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, monotonically_increasing_id

from scanward.functions.csv_text import parse_csv_fields, is_blank
from scanward.operators.ordering import with_row_numbers


def read_text_lines(
    spark: SparkSession, path: str, *, header: bool = False
) -> DataFrame:
    """Read text files as `line_no` and `line_text`, numbered in file order regardless of input splits.

    With `header`, drop the first line and any identical first line in subsequent files.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_split"),
    )
    numbered = with_row_numbers(
        lines, ["file_path", "file_block_start", "place_in_split"]
    )
    if header:
        first_lines = numbered.groupBy("file_path").agg(
            F.min("row_no").alias("row_no"), min_by("line_text", "row_no").alias("top")
        )
        headers = first_lines.filter(
            col("top") == numbered.filter("row_no = 1").select("line_text").scalar()
        )
        numbered = numbered.join(headers, "row_no", "left_anti")
    return numbered.select(col("row_no").alias("line_no"), "line_text")


def read_severity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained severity CSV (header, then disease, level, name, description) as `severity_rules`."""
    columns = ("disease", "severity_level", "severity_name", "description")
    lines = read_text_lines(spark, path, header=True).filter(
        ~is_blank(col("line_text"))
    )
    rules = lines.select(
        "line_no", parse_csv_fields(col("line_text"), columns).alias("rule")
    )
    return rules.select("line_no", "rule.*").withColumn(
        "severity_level", col("severity_level").cast("int")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file with schema inference. Corrupt records are kept in `unparsed_line`."""
    return spark.read.option("columnNameOfCorruptRecord", "unparsed_line").json(path)
