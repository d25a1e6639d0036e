"""Helpers for labels: the JSON arrays of findings that scoring attaches to images, sorted by descending severity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    expr,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from scanward.functions.json_text import with_column_once, with_parsed_json
from scanward.functions.numbers import finite_or_null

NO_FINDING = "No Finding"
ERROR = "Error"
UNKNOWN = "Unknown"

FAILED_LEVEL = -1
SEVERE_LEVEL = 3
LEVELS = (0, 1, 2, 3, 4)

# The clinic's display names for levels 0 to 4 on the worklist and the dashboard, and for special findings.
LEVEL_NAMES = ("Bình thường", "Nhẹ", "Trung bình", "Nặng", "Rất nặng")
DASHBOARD_LEVEL_NAMES = (
    "Bình thường",
    "Nhẹ",
    "Trung bình",
    "Nghiêm trọng",
    "Rất nghiêm trọng",
)
UNGRADED_NAME = "Không xác định"
FAILED_NAME = "Lỗi"
CLEAR_DESCRIPTION = "Không phát hiện bất thường"
FAILED_DESCRIPTION = "Không thể phân tích: "

FINDING_FIELD_TYPES = {
    "disease": "string",
    "probability": "double",
    "severity_level": "int",
    "severity_name": "string",
    "description": "string",
}
ALL_FIELDS = tuple(FINDING_FIELD_TYPES)

HIGH_CONFIDENCE_PCT = 70
MID_CONFIDENCE_PCT = 40

HAS_FINDINGS = "label_state IN ('array', 'object')"
_IS_OBJECT = (
    r"(NOT startswith(predicted_label, '[') AND predicted_label RLIKE r'\A\s*\{')"
)
# sort_array puts nulls first, so checking index 0 detects any null element, which is not a valid finding.
_LABEL_STATE = f"""
    CASE WHEN predicted_label IS NULL OR predicted_label = '' THEN 'missing'
        WHEN size(findings) = 0 THEN 'empty'
        WHEN get(sort_array(findings), 0) IS NULL THEN 'broken'
        WHEN NOT {_IS_OBJECT} THEN 'array'
        WHEN size(findings) = 1 THEN 'object'
        ELSE 'broken' END"""


def findings_schema(fields: Sequence[str] = ALL_FIELDS, **type_overrides: str) -> str:
    types = FINDING_FIELD_TYPES | type_overrides
    return f"array<struct<{','.join(f'{name}:{types[name]}' for name in fields)}>>"


def with_findings(
    df: DataFrame, fields: Sequence[str] = ALL_FIELDS, **type_overrides: str
) -> DataFrame:
    """Parse `predicted_label` into `findings`, reading only `fields`, and classify it as `label_state`.

    The state is 'missing' (null or empty string), 'empty' (`[]`), 'object' (a single finding object), 'array'
    or 'broken' (everything else). `findings` is empty unless the state is 'object' or 'array'.
    """
    # Older writers stored levels as 3.0, which the JSON parser rejects for an integer field.
    read_schema = findings_schema(fields, **type_overrides, severity_level="double")
    array_json = expr(
        f"IF({_IS_OBJECT}, concat('[', predicted_label, ']'), predicted_label)"
    )
    parsed = with_parsed_json(df, "findings", array_json, read_schema)
    cast_expr = f"try_cast(findings AS {findings_schema(fields, **type_overrides)})"
    classified = with_column_once(parsed, "label_state", expr(_LABEL_STATE))
    return classified.withColumn(
        "findings", expr(f"IF({HAS_FINDINGS}, {cast_expr}, array())")
    )


def get_severity_level(finding: Column) -> Column:
    return coalesce(finding["severity_level"], lit(0))


def get_disease(finding: Column) -> Column:
    return coalesce(finding["disease"], lit(UNKNOWN))


def get_probability(finding: Column) -> Column:
    return coalesce(finding["probability"], lit(0))


def distinct_diseases(findings: Column, exclude: Sequence[str] = ()) -> Column:
    """Return a label's sorted distinct diseases, omitting null or empty names and those in `exclude`."""
    excluded_names = array(lit(None).cast("string"), *map(lit, ("", *exclude)))
    return sort_array(array_except(findings["disease"], excluded_names))


def sort_by_severity(findings: Column) -> Column:
    """Sort findings by severity level, then probability, both descending. The sort is stable."""
    keyed = transform(
        findings,
        lambda finding, index: struct(
            (-get_severity_level(finding)).alias("level"),
            (-get_probability(finding)).alias("probability"),
            index.alias("place"),
            finding.alias("finding"),
        ),
    )
    return when(size(findings) > 1, sort_array(keyed)["finding"]).otherwise(findings)


def probability_pct(raw_probability: Column) -> Column:
    """Convert a probability to a percentage with one decimal, or 0 if missing. Values above 1 are already percentages.

    Rounding uses the decimal type whenever the value fits, because a double would round ties such as 0.6545 down.
    """

    def to_percentage(probability: Column) -> Column:
        scaled = (F.round(probability, 3) * 100).cast("double")
        return when(probability <= 1, scaled).otherwise(
            F.round(probability, 1).cast("double")
        )

    return coalesce(
        to_percentage(raw_probability.try_cast("decimal(38,24)")),
        to_percentage(finite_or_null(raw_probability.try_cast("double"))),
        lit(0.0),
    )


def confidence_band(percentage: Column) -> Column:
    return (
        when(percentage >= HIGH_CONFIDENCE_PCT, "high")
        .when(percentage >= MID_CONFIDENCE_PCT, "mid")
        .otherwise("low")
    )
