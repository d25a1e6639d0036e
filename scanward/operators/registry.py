"""Resolve a log of create and delete requests as if they were applied sequentially.

A create inserts a record unless its patient id already has one; a delete removes the id's oldest record.
To avoid replaying a patient's log in a single task, the n-th delete of an id is assigned *slot* n. The slot
maps to the id's n-th existing record or, if there is none, to the record of the first create since the
previous delete.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from scanward import schemas
from scanward.functions.clock import make_object_id
from scanward.functions.demographics import is_invalid_age, is_invalid_sex
from scanward.operators.ordering import scan_in_order
from scanward.operators.skew import find_hot_keys, broadcast_or_salted_join
from scanward.workspace import materialize

CREATE, DELETE = "create", "delete"
CREATED, DELETED = "created", "deleted"
DECISIONS_SCHEMA = f"{schemas.PATIENT_REQUESTS}, outcome string, record_id string"


def decide_requests(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct request with its `outcome` and the `record_id` it created or deleted.

    Requests are ordered by `requested_at`, then `request_id`. The no-op outcomes are
    'missing_field', 'bad_age', 'bad_sex', 'exists', 'not_found' and 'unknown_kind'.
    """
    validated_df = materialize(
        requests.distinct().withColumn("outcome", _validation_error())
    )
    valid_df = validated_df.filter(col("outcome").isNull())
    is_delete = col("request_kind") == DELETE

    sequenced_df = scan_in_order(
        valid_df,
        group=["patient_id"],
        order=["requested_at", "request_id"],
        running={"deletes": is_delete.cast("int"), "place": lit(1)},
        previous={"previous_kind": col("request_kind")},
        hot=find_hot_keys(valid_df, "patient_id"),
    )
    # A create that follows a create can never succeed, so give it a unique negative slot that matches nothing.
    slot = (
        when(is_delete, col("deletes"))
        .when(col("previous_kind") == CREATE, -col("place"))
        .otherwise(col("deletes") + 1)
    )
    records_df = patients.select("patient_id", col("record_id").alias("stored_id"))
    requested_ids_df = valid_df.select("patient_id").distinct()
    existing_df = scan_in_order(
        broadcast_or_salted_join(
            records_df,
            requested_ids_df,
            "patient_id",
            spread_by="stored_id",
            how="left_semi",
        ),
        group=["patient_id"],
        order=["stored_id"],
        running={"slot": lit(1)},
        hot=find_hot_keys(patients, "patient_id"),
    )
    joined_df = sequenced_df.withColumn("slot", slot).join(
        existing_df, ["patient_id", "slot"], "left"
    )

    creates_record = ~is_delete & (col("slot") > 0) & col("stored_id").isNull()
    new_id = when(
        creates_record, make_object_id(col("requested_at"), col("request_id"))
    )
    slot_record_id = coalesce(
        col("stored_id"), F.max(new_id).over(Window.partitionBy("patient_id", "slot"))
    )
    has_effect = col("record_id").isNotNull()
    outcome = when(
        is_delete, when(has_effect, DELETED).otherwise("not_found")
    ).otherwise(when(has_effect, CREATED).otherwise("exists"))
    decisions_df = joined_df.withColumn(
        "record_id", when(is_delete, slot_record_id).otherwise(new_id)
    )
    decisions_df = decisions_df.withColumn("outcome", outcome).select(
        *schemas.column_names(DECISIONS_SCHEMA)
    )
    return decisions_df.unionByName(
        validated_df.filter(col("outcome").isNotNull()), allowMissingColumns=True
    )


def with_decisions_applied(patients: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply the resolved creates and deletes to the registry. This operation is idempotent."""
    created_df = decisions.filter(col("outcome") == CREATED).withColumnRenamed(
        "requested_at", "created_at"
    )
    deleted_df = decisions.filter(col("outcome") == DELETED)
    return with_records_added(patients, created_df).join(
        deleted_df, "record_id", "left_anti"
    )


def with_records_added(patients: DataFrame, records: DataFrame) -> DataFrame:
    """Append the `records` whose `record_id` is not already in the registry."""
    new_records_df = records.select(*patients.columns).join(
        patients, "record_id", "left_anti"
    )
    return patients.unionByName(new_records_df)


def _validation_error() -> Column:
    """Return the reason a request is rejected regardless of registry state, or null if it is valid."""
    kind = col("request_kind")
    patient_id = col("patient_id")
    return (
        when(kind == DELETE, when(patient_id.isNull(), "not_found"))
        .when(kind != CREATE, "unknown_kind")
        .when(patient_id.isNull() | col("patient_name").isNull(), "missing_field")
        .when(is_invalid_age(col("patient_age")), "bad_age")
        .when(is_invalid_sex(col("patient_sex")), "bad_sex")
    )
