"""Change logs for immutable stored documents. Each change is appended as one log record and merged on read.

A prediction change record has an `action`, a `changed_at` timestamp, and the values that it sets:

- 'mark' sets `examined` and `examined_at`. Marks apply in order of `changed_at` and then `mark_id`, regardless of
  arrival order. A late mark can therefore precede existing ones, so marks that are currently no-ops are logged too.
- 'relabel' sets `predicted_label`.
- 'delete' removes the prediction.

A record that updates a prediction's latest state also holds the previous state in `before`. This lets a stream retract
a prediction's contribution to an aggregate without keeping state for every prediction.

A patient change record is an 'insert' with all the patient's fields, or a 'delete'.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    current_timestamp,
    desc,
    equal_null,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from scanward import schemas
from scanward.operators.marks import examined_time, sortable_mark
from scanward.operators.ordering import scan_in_order
from scanward.operators.skew import find_hot_keys, salted_join

MARK = "mark"
RELABEL = "relabel"
INSERT = "insert"
DELETE = "delete"
STORED, UPDATE = "stored", "update"

_STATE_COLUMNS = ("examined", "examined_at", "predicted_label")


def current_predictions(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Apply all changes in `log` to the `stored` predictions, adding `last_mark` and `mark_count`."""
    mark = struct(
        col("changed_at").alias("marked_at"), "mark_id", "examined", "examined_at"
    )
    latest_changes = log.groupBy("prediction_id").agg(
        F.max(when(_is_action(MARK), mark)).alias("_mark"),
        F.max(when(_is_action(RELABEL), struct("changed_at", "predicted_label"))).alias(
            "_label"
        ),
        bool_or(_is_action(DELETE)).alias("_is_deleted"),
        count("mark_id").alias("_marks"),
    )
    state = coalesce(
        col("_mark").dropFields("marked_at", "mark_id"),
        struct("examined", "examined_at"),
    )
    updated_columns = {
        "examined": state["examined"],
        "examined_at": state["examined_at"],
        "predicted_label": coalesce("_label.predicted_label", "predicted_label"),
        "last_mark": col("_mark").dropFields("examined_at"),
        "mark_count": zeroifnull("_marks"),
    }
    active = stored.join(latest_changes, "prediction_id", "left").filter(
        "_is_deleted IS NOT TRUE"
    )
    return active.withColumns(updated_columns).drop(*latest_changes.columns[1:])


def current_patients(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Apply all changes in `log` to the `stored` registry records."""
    inserted = log.filter(_is_action(INSERT)).select(
        *schemas.column_names(schemas.PATIENTS)
    )
    return stored.unionByName(inserted, allowMissingColumns=True).join(
        log.filter(_is_action(DELETE)), "record_id", "left_anti"
    )


class ChangeLog(NamedTuple):
    name: str
    schema: str
    apply: Callable[[DataFrame, DataFrame], DataFrame]


CHANGE_LOGS = {
    "predictions": ChangeLog(
        "prediction_changes", schemas.PREDICTION_CHANGES, current_predictions
    ),
    "patients": ChangeLog("patient_changes", schemas.PATIENT_CHANGES, current_patients),
}


def with_before_state(predictions: DataFrame) -> DataFrame:
    """Snapshot each prediction's state in a `before` column, prior to updating it."""
    return predictions.withColumn("before", struct(*_STATE_COLUMNS))


def build_prediction_changes(updated: DataFrame, action: str) -> DataFrame:
    """Build change records for predictions modified since `with_before_state`, or for all rows if `action` is a delete.

    Records get the current timestamp, except for marks. Those get the earliest possible timestamp, so that they do not
    override a later mark by a doctor that has not arrived yet.
    """
    changed = (
        updated
        if action == DELETE
        else updated.filter(col("before") != struct(*_STATE_COLUMNS))
    )
    earliest = expr(
        "greatest(last_mark.marked_at + INTERVAL 1 MICROSECOND, examined_at, timestamp_seconds(0))"
    )
    return _build_change_records(
        changed, action, earliest if action == MARK else current_timestamp(), lit(None)
    )


def build_mark_changes(current: DataFrame, marks: DataFrame) -> DataFrame:
    """Build a change record for each mark that matches a `current` prediction. `marks` must be new and deduplicated."""
    latest_marks = marks.groupBy("prediction_id").agg(
        F.max(sortable_mark()).alias("newest")
    )
    targets = with_before_state(current).select(
        "prediction_id", "patient_id", "before", "last_mark"
    )
    matched = salted_join(
        marks,
        targets.join(latest_marks, "prediction_id"),
        "prediction_id",
        spread_by="mark_id",
        how="inner",
    )
    is_latest = sortable_mark() == greatest("newest", "last_mark")
    marked = matched.withColumns(
        {
            "before": when(is_latest, col("before")),
            "examined_at": examined_time(sortable_mark()),
            "predicted_label": col("before.predicted_label"),
        }
    )
    return _build_change_records(marked, MARK, col("marked_at"), col("mark_id"))


def build_patient_changes(
    inserted: DataFrame, deleted: DataFrame | None = None
) -> DataFrame:
    """Build change records for `inserted` registry records and `deleted` ones (record_id, patient_id, deleted_at).

    Rows that originate from a request may reference it in `request_id`.
    """
    records = inserted.withColumns(
        {"action": lit(INSERT), "changed_at": col("created_at")}
    )
    if deleted is not None:
        deletes = deleted.withColumns(
            {"action": lit(DELETE), "changed_at": col("deleted_at")}
        )
        records = records.unionByName(deletes, allowMissingColumns=True)
    if "request_id" not in records.columns:
        records = records.withColumn("request_id", lit(None).cast("bigint"))
    return records.select(*schemas.column_names(schemas.PATIENT_CHANGES))


def build_signed_versions(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Emit each prediction state with `weight` 1, and a retraction with -1 when it ends. Supports streaming input.

    Any weighted sum over these rows equals the same sum over the current predictions. `changed_at` is null for a
    prediction's initial stored state.
    """
    after = struct(
        when(_is_action(MARK), col("examined"))
        .otherwise(col("before.examined"))
        .alias("examined"),
        coalesce("predicted_label", "before.predicted_label").alias("predicted_label"),
        lit(1).alias("weight"),
    )
    before = struct(
        "before.examined", "before.predicted_label", lit(-1).alias("weight")
    )
    versions = when(_is_action(DELETE), array(before)).otherwise(array(before, after))
    change_versions = log.filter("before IS NOT NULL").select(
        "prediction_id", "patient_id", "changed_at", inline(versions)
    )
    initial_versions = with_default_weight(
        stored.select("prediction_id", "patient_id", "examined", "predicted_label")
    )
    return change_versions.unionByName(initial_versions)


def with_default_weight(predictions: DataFrame) -> DataFrame:
    """Convert plain predictions to signed versions with `weight` 1. Already weighted input is returned unchanged."""
    if "weight" in predictions.columns:
        return predictions
    return predictions.withColumns(
        {"weight": lit(1), "changed_at": lit(None).cast("timestamp")}
    )


def is_effective_at(as_of: datetime | None) -> Column:
    """Check whether a record had taken effect at `as_of`. Naive datetimes are UTC; None matches all records."""
    if as_of is None:
        return lit(True)
    return col("changed_at") <= (as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC))


def compute_net_changes(
    stored: DataFrame, log: DataFrame, since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return one row with the final state of each prediction whose state differs between `since` and `until`.

    `change` is the first match among 'deleted', 'examined', 'reopened', 'relabelled' and 'reexamined'.
    `record_count` is the prediction's number of log records in the interval. Changes that cancel out produce no row,
    nor does clearing a flag that was never set.
    """
    log = log.filter(is_effective_at(until))
    change_counts = (
        log.filter(~is_effective_at(since))
        .groupBy("prediction_id")
        .agg(count("*").alias("record_count"))
    )
    affected = stored.select("prediction_id", "patient_id", *_STATE_COLUMNS).join(
        change_counts, "prediction_id"
    )
    start_state = with_before_state(
        current_predictions(affected, log.filter(is_effective_at(since)))
    ).drop(*_STATE_COLUMNS)
    end_state = current_predictions(affected, log).select(
        "prediction_id", *_STATE_COLUMNS, lit(True).alias("remains")
    )
    was_examined, is_examined = (
        col(flag).eqNullSafe(True) for flag in ("before.examined", "examined")
    )
    change_type = (
        when(isnull("remains"), "deleted")
        .when(is_examined & ~was_examined, "examined")
        .when(was_examined & ~is_examined, "reopened")
        .when(~equal_null("predicted_label", "before.predicted_label"), "relabelled")
        .when(
            is_examined & ~equal_null("examined_at", "before.examined_at"), "reexamined"
        )
    )
    net_changes = (
        start_state.join(end_state, "prediction_id", "left")
        .withColumn("change", change_type)
        .dropna(subset="change")
    )
    return net_changes.select(
        "prediction_id", "patient_id", "change", *_STATE_COLUMNS, "record_count"
    )


def prediction_history(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return each prediction's history: version 0 is 'stored', followed by one version per change in time order.

    Marks appear as 'update', and those that clear an already cleared flag are skipped. Other changes have a null
    examined state.
    """
    hot_keys = find_hot_keys(log, "prediction_id")
    group_keys = ["prediction_id"]
    initial_versions = stored.select(
        "prediction_id",
        "patient_id",
        "examined",
        "examined_at",
        lit(STORED).alias("action"),
    )
    log = log.drop("predicted_label", "before")
    states = initial_versions.unionByName(
        log.filter(_is_action(MARK)), allowMissingColumns=True
    )
    with_previous = scan_in_order(
        states,
        group=group_keys,
        order=["changed_at", "mark_id"],
        previous={"was": col("examined")},
        hot=hot_keys,
    )
    versions = (
        with_previous.filter("examined OR was IS NOT FALSE")
        .drop("was")
        .unionByName(log.filter(~_is_action(MARK)))
    )
    ranked_versions = scan_in_order(
        versions,
        group=group_keys,
        order=[desc("changed_at"), desc("mark_id"), "action"],
        running={"place": lit(1)},
        totals={"versions": lit(1)},
        previous={"valid_to": col("changed_at")},
        hot=hot_keys,
    )
    return ranked_versions.select(
        col("prediction_id").alias("document_id"),
        (col("versions") - col("place")).alias("version_no"),
        when(_is_action(MARK), UPDATE).otherwise(col("action")).alias("action"),
        "patient_id",
        "examined",
        "examined_at",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def patient_history(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return each registry record's history: 'stored' (version 0) or 'insert' (version 1), then its 'delete', if any.

    A record inserted by a request uses 'request:<request_id>' as its `document_id`.
    """
    stored_versions = stored.select(
        "record_id", "patient_id", lit(STORED).alias("action")
    )
    inserts = log.filter(_is_action(INSERT)).select(
        *stored_versions.columns, "changed_at", "request_id"
    )
    deletes = log.filter(_is_action(DELETE)).select(
        "record_id", col("changed_at").alias("deleted_at")
    )

    def build_version(
        version_no: Column, action: Column, valid_from_col: str, valid_to: Column
    ) -> Column:
        fields = {
            "version_no": version_no,
            "action": action,
            "valid_from": col(valid_from_col),
            "valid_to": valid_to,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    first_version_no = _is_action(INSERT).cast("bigint")
    first_version = build_version(
        first_version_no, col("action"), "changed_at", col("deleted_at")
    )
    delete_version = build_version(
        first_version_no + 1, lit(DELETE), "deleted_at", lit(None).cast("timestamp")
    )
    return (
        stored_versions.unionByName(inserts, allowMissingColumns=True)
        .join(deletes, "record_id", "left")
        .select(
            expr("coalesce('request:' || request_id, record_id) AS document_id"),
            "patient_id",
            inline(
                when(isnull("deleted_at"), array(first_version)).otherwise(
                    array(first_version, delete_version)
                )
            ),
        )
    )


def _build_change_records(
    changed: DataFrame, action: str, changed_at: Column, mark_id: Column
) -> DataFrame:
    action_columns = {
        MARK: ("examined", "examined_at"),
        RELABEL: ("predicted_label",),
        DELETE: (),
    }[action]
    return changed.select(
        "prediction_id",
        "patient_id",
        lit(action).alias("action"),
        changed_at.alias("changed_at"),
        mark_id.cast("bigint").alias("mark_id"),
        *[
            when(lit(name in action_columns), col(name)).alias(name)
            for name in _STATE_COLUMNS
        ],
        "before",
    )


def _is_action(action: str) -> Column:
    return col("action") == action
