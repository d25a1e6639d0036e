"""Load severity rules and use them to convert scorer outputs into graded findings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from scanward.arguments import require_probability
from scanward.functions import labels
from scanward.functions.json_text import (
    nested_literal,
    to_json_with_nulls,
    with_column_once,
)
from scanward.functions.numbers import sigmoid
from scanward.functions.text import has_text
from scanward.operators.bounded import collect_at_most
from scanward.operators.cases import first_finding, has_findings

MAX_RULE_LINES = 10_000

Grade = Mapping[str, object]
DEFAULT_GRADE: Grade = {
    "severity_level": 0,
    "severity_name": labels.UNGRADED_NAME,
    "description": "",
}
NO_FINDING_GRADE: Grade = {
    "severity_level": 0,
    "severity_name": labels.LEVEL_NAMES[0],
    "description": labels.CLEAR_DESCRIPTION,
}
FAILED_GRADE: Grade = {
    "severity_level": labels.FAILED_LEVEL,
    "severity_name": labels.FAILED_NAME,
}

_GRADE_FIELDS = "severity_level:int,severity_name:string,description:string"


def load_grades(rules: DataFrame) -> dict[str, Grade]:
    """Return the grade from each disease's last rule.

    The rules are maintained manually, so they are small enough to inline in a query plan.
    """
    rows = collect_at_most(
        rules.filter("disease IS NOT NULL"),
        MAX_RULE_LINES,
        "lines in the severity list",
    )
    sorted_rows = sorted(rows, key=lambda row: row.line_no)
    return {
        row.disease: {name: row[name] for name in DEFAULT_GRADE} for row in sorted_rows
    }


def build_severity_lookup(rules: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the grade of each disease in the rules or the model; `line_count` 0 indicates a missing rule."""
    last_grade = max_by(struct(*DEFAULT_GRADE), "line_no")
    return (
        rules.unionByName(
            classes.select("disease", "class_no"), allowMissingColumns=True
        )
        .filter(has_text(col("disease")))
        .groupBy("disease")
        .agg(
            coalesce(
                last_grade, nested_literal(DEFAULT_GRADE, f"struct<{_GRADE_FIELDS}>")
            ).alias("grade"),
            count("line_no").alias("line_count"),
            (count("class_no") > 0).alias("in_model"),
        )
        .select("disease", "grade.*", "line_count", "in_model")
    )


def detected_findings(
    logits: Column,
    diseases: Sequence[str],
    grades: Mapping[str, Grade],
    threshold: float,
) -> Column:
    """Return the graded findings with a probability at or above `threshold`, in model output order.

    `diseases` names the model outputs, with an empty name for unused ones. Missing, NaN and extra
    logits are ignored.
    """
    require_probability("threshold", threshold)
    findings = [
        {"disease": disease, **grades.get(disease, DEFAULT_GRADE)} if disease else None
        for disease in diseases
    ]

    def apply_threshold(finding: Column, logit: Column) -> Column:
        return when(
            sigmoid(logit).between(threshold, 1.0),
            finding.withField("probability", sigmoid(logit)),
        )

    return array_compact(
        zip_with(
            nested_literal(findings, labels.findings_schema()), logits, apply_threshold
        )
    )


def label_findings(
    detected: Column, is_failed: Column, error_message: Column
) -> Column:
    """Return the detected findings, most severe first, or a single 'Error' (on failure) or 'No Finding' entry."""
    error = {"disease": labels.ERROR, "probability": 0.0, **FAILED_GRADE}
    no_finding = {"disease": labels.NO_FINDING, "probability": 1.0, **NO_FINDING_GRADE}
    placeholders = nested_literal([error, no_finding], labels.findings_schema())
    description = concat_ws("", lit(labels.FAILED_DESCRIPTION), error_message)
    return (
        when(
            is_failed, array(get(placeholders, 0).withField("description", description))
        )
        .when(size(detected) == 0, F.slice(placeholders, 2, 1))
        .otherwise(labels.sort_by_severity(detected))
    )


def regrade(predictions: DataFrame, grades: Mapping[str, Grade]) -> DataFrame:
    """Apply the current grades to prediction labels. Labels without findings are left unchanged."""
    regraded_df = _with_regraded(
        labels.with_findings(predictions), grades, labels.ALL_FIELDS
    )
    label = when(has_findings(), to_json_with_nulls(col("regraded"))).otherwise(
        col("predicted_label")
    )
    return regraded_df.withColumn("predicted_label", label).select(*predictions.columns)


def regrade_changes(predictions: DataFrame, grades: Mapping[str, Grade]) -> DataFrame:
    """Return the cases whose primary disease or severity level would be changed by `regrade`."""
    fields = ("disease", "probability", "severity_level")
    regraded_df = _with_regraded(
        labels.with_findings(predictions, fields), grades, fields
    )
    comparison_df = with_column_once(regraded_df, "new", get("regraded", 0)).select(
        "prediction_id",
        labels.get_disease(first_finding()).alias("old_disease"),
        labels.get_severity_level(first_finding()).alias("old_level"),
        labels.get_disease(col("new")).alias("new_disease"),
        labels.get_severity_level(col("new")).alias("new_level"),
    )
    return comparison_df.filter("old_disease != new_disease OR old_level != new_level")


def _with_regraded(
    cases: DataFrame, grades: Mapping[str, Grade], fields: Sequence[str]
) -> DataFrame:
    """Add the updated findings as `regraded`, sorted by severity. Diseases not in `grades` keep their grade."""
    grade_lookup = nested_literal(grades, f"map<string,struct<{_GRADE_FIELDS}>>")
    new_grades = transform(
        "findings",
        lambda finding: try_element_at(grade_lookup, labels.get_disease(finding)),
    )

    def apply_grade(finding: Column, grade: Column) -> Column:
        merged = struct(
            *[
                (grade if name in DEFAULT_GRADE else finding)[name].alias(name)
                for name in fields
            ]
        )
        return when(grade.isNull(), finding).otherwise(merged)

    return cases.withColumn(
        "regraded", zip_with("findings", new_grades, apply_grade)
    ).withColumn("regraded", labels.sort_by_severity(col("regraded")))
