"""Reports that join the patient registry with predictions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from scanward.arguments import require_between, require_valid_regex
from scanward.functions.demographics import SEXES
from scanward.functions.numbers import finite_or_null, nullify_non_finite
from scanward.functions.text import has_text, name_key, name_matches, text_or_null
from scanward.operators.cases import as_cases, case_level, first_finding, is_open
from scanward.operators.ordering import (
    first_per_key,
    paginate,
    row_count,
    scan_in_order,
)
from scanward.operators.skew import (
    HotKeys,
    find_hot_keys,
    anti_join_groups,
    salted_join,
)

MAX_PAGE_SIZE = 200
NO_DISEASE = "N/A"


def get_earliest_records(patients: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the earliest record per patient id, which the service treats as authoritative."""
    records_df = patients.select(*dict.fromkeys(["patient_id", "record_id", *columns]))
    return first_per_key(records_df, ["patient_id"], ["record_id"]).select(
        "patient_id", *columns
    )


def count_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("patient_id").agg(count("*").alias("total_predictions"))


def filter_by_name(patients: DataFrame, pattern: str | None = None) -> DataFrame:
    """Return records whose name matches a case-insensitive regex, or all records if no pattern is given."""
    if not pattern:
        return patients
    require_valid_regex(patients.sparkSession, pattern)
    return patients.filter(name_matches(col("patient_name"), pattern))


def totals(
    patients: DataFrame, predictions: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Return one row with the counts of all predictions, matching records and distinct matching patient ids."""
    counts_df = filter_by_name(patients, pattern).agg(
        count("*").alias("record_count"),
        count_distinct("patient_id").alias("patient_count"),
    )
    return counts_df.select(
        row_count(predictions).alias("prediction_count"),
        "record_count",
        "patient_count",
    )


def directory(
    patients: DataFrame,
    predictions: DataFrame,
    *,
    pattern: str | None = None,
    limit: int = 50,
    skip: int = 0
) -> DataFrame:
    """Return a page of matching records, newest first, with `total_predictions` and the match count as `total`."""
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    require_between("skip", skip, 0)
    matches_df = filter_by_name(patients, pattern)
    page_df = paginate(matches_df, [desc("created_at"), desc("record_id")], limit, skip)
    # Broadcast the page (at most MAX_PAGE_SIZE rows) to count predictions only for its patients.
    page_predictions_df = predictions.join(
        broadcast(page_df.select("patient_id")), "patient_id", "left_semi"
    )
    df = page_df.join(
        count_predictions(page_predictions_df), "patient_id", "left"
    ).fillna({"total_predictions": 0})
    return df.withColumn("total", row_count(matches_df))


def build_histories(patients: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per prediction for each registered patient, numbered newest first.

    A patient without predictions gets a single row with `history_no` 0.
    """
    identified_df = predictions.filter(col("patient_id").isNotNull())
    hot = find_hot_keys(identified_df, "patient_id")
    contacts_df = get_earliest_records(patients, "patient_name", "phone")
    cases_df = as_cases(identified_df).select(
        "patient_id",
        "prediction_id",
        coalesce(text_or_null(first_finding()["disease"]), lit(NO_DISEASE)).alias(
            "disease"
        ),
        case_level().alias("severity_level"),
    )
    number_rows = partial(
        scan_in_order,
        group=["patient_id"],
        order=[desc("prediction_id")],
        running={"history_no": lit(1)},
        totals={"total_predictions": lit(1)},
    )
    # Non-skewed keys are numbered and joined in one shuffle. There are at most four hot keys per
    # shuffle partition, so their contact details can be broadcast to their slices.
    history_df = number_rows(
        cases_df.filter(~hot.is_hot()), hot=HotKeys("patient_id")
    ).join(contacts_df, "patient_id")
    if hot:
        hot_contacts_df = broadcast(contacts_df.filter(hot.is_hot()))
        history_df = history_df.unionByName(
            number_rows(cases_df.filter(hot.is_hot())).join(
                hot_contacts_df, "patient_id"
            )
        )
    no_history_df = anti_join_groups(contacts_df, identified_df, "patient_id")
    return (
        history_df.unionByName(no_history_df, allowMissingColumns=True)
        .fillna({"history_no": 0, "total_predictions": 0})
        .select(
            "patient_id",
            "history_no",
            "patient_name",
            "phone",
            "total_predictions",
            "prediction_id",
            "disease",
            "severity_level",
        )
    )


def build_profile(
    patients: DataFrame,
    predictions: DataFrame,
    patient_id: str,
    *,
    limit: int = MAX_PAGE_SIZE,
    skip: int = 0
) -> DataFrame:
    """Return a patient's record with `total_predictions` and one page of history nested as `predictions`.

    An unknown id returns no rows. The history is paginated because it must fit in a single row;
    use `build_histories` for the full history.
    """
    require_between("limit", limit, 1, MAX_PAGE_SIZE)
    require_between("skip", skip, 0)
    matches_patient = col("patient_id") == patient_id
    history_df = nullify_non_finite(predictions.filter(matches_patient))
    page_df = paginate(history_df, [desc("prediction_id")], limit, skip)
    nested_df = page_df.agg(
        sort_array(collect_list(struct("row_no", *history_df.columns)))
    )
    record_df = first_per_key(
        patients.filter(matches_patient), ["patient_id"], ["record_id"]
    )
    return record_df.withColumns(
        {"total_predictions": row_count(history_df), "predictions": nested_df.scalar()}
    )


def find_unregistered_patients(
    patients: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return patients who have predictions but no registry record, with the latest name on their predictions."""
    id_if_named = when(has_text(col("patient_name")), col("prediction_id"))
    patient_stats_df = (
        predictions.filter(has_text(col("patient_id")))
        .groupBy("patient_id")
        .agg(
            count("*").alias("total_predictions"),
            count_if(is_open()).alias("open_cases"),
            F.max("prediction_id").alias("latest_prediction_id"),
            max_by("patient_name", id_if_named).alias("patient_name"),
        )
    )
    return anti_join_groups(patient_stats_df, patients, "patient_id")


def find_demographic_mismatches(
    patients: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return predictions whose name, sex or age conflicts with the registry. Missing values are not mismatches."""
    registry_df = get_earliest_records(
        patients, "record_id", "patient_name", "patient_sex", "patient_age"
    ).toDF(
        "patient_id", "record_id", "registered_name", "registered_sex", "registered_age"
    )
    name = col("patient_name")
    registered_name = col("registered_name")
    sex = col("patient_sex")
    registered_sex = col("registered_sex")
    mismatch_flags = {
        # Most names match exactly, so comparing them directly first avoids lowercasing them.
        "name_differs": (name != registered_name)
        & (name_key(name) != name_key(registered_name)),
        "sex_differs": sex.isin(*SEXES)
        & registered_sex.isin(*SEXES)
        & (sex != registered_sex),
        "age_differs": F.abs(finite_or_null(col("patient_age")) - col("registered_age"))
        > 1,
    }
    flagged_df = salted_join(
        predictions, registry_df, "patient_id", spread_by="prediction_id", how="inner"
    ).select(
        "prediction_id",
        "patient_id",
        "record_id",
        *[
            coalesce(condition, lit(False)).alias(flag)
            for flag, condition in mismatch_flags.items()
        ],
    )
    return flagged_df.filter(" OR ".join(mismatch_flags))
