"""Apply create and delete requests to the patient registry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scanward.operators.registry import (
    CREATED,
    DECISIONS_SCHEMA,
    DELETED,
    decide_requests,
    with_decisions_applied,
)
from scanward.sources.store import PATIENTS, Store
from scanward.sources.tables import get_table, write_table
from scanward.workspace import run_concurrently


@dataclass(frozen=True)
class RegistryUpdate:
    patients: DataFrame
    decisions: DataFrame


def apply_requests(
    patients: DataFrame, requests: DataFrame, output_dir: str
) -> RegistryUpdate:
    """Write `request_decisions`, list no-op requests in `refused_requests`, and append the rest to the change log.

    A new registry in `output_dir` is initialized from `patients`. Each request is evaluated once, so reruns are
    idempotent. Predictions are never modified.
    """
    store = Store(patients.sparkSession, output_dir).start_with(PATIENTS, patients)
    decisions = record_new_decisions(store.patients(), requests, output_dir)
    rejected = decisions.filter(~col("outcome").isin(CREATED, DELETED)).drop(
        "record_id"
    )
    run_concurrently(
        store.spark,
        lambda: store.record_patients(*get_inserts_and_deletes(decisions)),
        lambda: write_table(
            rejected.withColumnRenamed("outcome", "reason"),
            output_dir,
            "refused_requests",
        ),
    )
    return RegistryUpdate(store.patients(), decisions)


def get_inserts_and_deletes(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records to insert and the records to delete for `decisions`, each with its `request_id`."""
    inserts = decisions.filter(col("outcome") == CREATED).withColumnRenamed(
        "requested_at", "created_at"
    )
    deletes = decisions.filter(col("outcome") == DELETED).withColumnRenamed(
        "requested_at", "deleted_at"
    )
    return inserts, deletes.select(
        "record_id", "patient_id", "deleted_at", "request_id"
    )


def record_new_decisions(
    patients: DataFrame, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Append decisions for unprocessed requests to `request_decisions` and return the full table."""
    decisions_table = get_table(
        patients.sparkSession, output_dir, "request_decisions", DECISIONS_SCHEMA
    )
    if decisions_table.exists():
        patients = with_decisions_applied(patients, decisions_table.read())
        requests = requests.distinct().join(
            decisions_table.read(), "request_id", "left_anti"
        )
    decisions_table.append(decide_requests(patients, requests))
    return decisions_table.read()
