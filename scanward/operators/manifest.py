"""The batch feed's CSV manifest: one line per pending image in the inbox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, concat, lit, split

from scanward.arguments import require_between
from scanward.functions.csv_text import (
    parse_csv_fields,
    is_blank,
    parse_non_negative_int,
)
from scanward.functions.json_text import with_column_once
from scanward.functions.paths import numbered_batch_folder
from scanward.operators.ordering import with_row_numbers

BATCH_SIZE = 5
MANIFEST_COLUMNS = (
    "image_index",
    "follow_up",
    "patient_id",
    "patient_name",
    "patient_age",
    "patient_sex",
    "finding_labels",
)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into typed columns. Blank lines are skipped, and a malformed field does not affect the others."""
    text = col("line_text")
    parsed = with_column_once(
        lines.filter(~is_blank(text)),
        "_fields",
        parse_csv_fields(text, MANIFEST_COLUMNS),
    )
    return parsed.select(*lines.drop("line_text").columns, "_fields.*").withColumns(
        {
            "follow_up": parse_non_negative_int(col("follow_up")),
            "patient_age": parse_non_negative_int(col("patient_age")),
            "finding_labels": split("finding_labels", r"\|"),
        }
    )


def assign_batches(lines: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Parse manifest lines and assign each a `batch_no` (1-based, in file order) and a `landed_path`."""
    require_between("batch_size", batch_size, 1)
    numbered = with_row_numbers(lines.filter(~is_blank(col("line_text"))), ["line_no"])
    return (
        parse_manifest(numbered)
        .withColumn("batch_no", ceil(col("row_no") / batch_size))
        .withColumn(
            "landed_path",
            concat(numbered_batch_folder(col("batch_no")), lit("/"), "image_index"),
        )
        .drop("row_no", "total")
    )
