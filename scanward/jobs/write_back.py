"""Write pending marks and patient requests back to the store used for reporting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from scanward import schemas
from scanward.jobs.registry import record_new_decisions, get_inserts_and_deletes
from scanward.operators.changes import DELETE, INSERT, UPDATE
from scanward.operators.marks import get_state_changes
from scanward.sources.connectors import DocumentStore
from scanward.sources.store import Store
from scanward.workspace import materialize


class ClinicStore(Protocol):
    """A store of predictions and patients that can be modified by ID. Failed writes must raise."""

    def read_predictions(self, spark: SparkSession) -> DataFrame: ...

    def read_patients(self, spark: SparkSession) -> DataFrame: ...

    def set_examined(self, states: DataFrame) -> None:
        """Set `examined` and `examined_at` by `prediction_id`, on existing predictions only.

        Each row also includes the mark that caused the change.
        """

    def change_patients(self, inserted: DataFrame, deleted: DataFrame) -> None:
        """Insert the `inserted` records and delete `deleted` by `record_id`; see `registry.get_inserts_and_deletes`."""


@dataclass(frozen=True)
class TableClinicStore:
    """A `ClinicStore` backed by the `Store` in a directory. Each change appends one record."""

    folder: str

    def read_predictions(self, spark: SparkSession) -> DataFrame:
        return Store(spark, self.folder).predictions()

    def read_patients(self, spark: SparkSession) -> DataFrame:
        return Store(spark, self.folder).patients()

    def set_examined(self, states: DataFrame) -> None:
        Store(states.sparkSession, self.folder).record_marks(states)

    def change_patients(self, inserted: DataFrame, deleted: DataFrame) -> None:
        Store(inserted.sparkSession, self.folder).record_patients(inserted, deleted)


@dataclass(frozen=True)
class DocumentClinicStore:
    """A `ClinicStore` backed by two document store collections.

    Spark connectors do not support deletes, so `delete_patients` is called on the executors with each partition's IDs.
    """

    predictions: DocumentStore
    patients: DocumentStore
    delete_patients: Callable[[Iterator[str]], object]

    def read_predictions(self, spark: SparkSession) -> DataFrame:
        return self.predictions.read_predictions(spark)

    def read_patients(self, spark: SparkSession) -> DataFrame:
        return self.patients.read_patients(spark)

    def set_examined(self, states: DataFrame) -> None:
        self.predictions.set_examined(states)

    def change_patients(self, inserted: DataFrame, deleted: DataFrame) -> None:
        delete = self.delete_patients
        deleted.foreachPartition(lambda rows: delete(row.record_id for row in rows))
        self.patients.insert_patients(
            inserted.select(*schemas.column_names(schemas.PATIENTS))
        )


@dataclass(frozen=True)
class WriteBackResult:
    changes: DataFrame
    counts: dict[str, int]


def write_back(
    store: ClinicStore, marks: DataFrame, requests: DataFrame, journal_dir: str
) -> WriteBackResult:
    """Write only the net changes to `store`, one per document modified by the marks and requests.

    Each request is evaluated once and recorded in `journal_dir`. Changes are diffed against the store's current state,
    so a rerun writes only what a failed run missed. Inserts are reported by their request ID.
    """
    spark = marks.sparkSession
    patients = store.read_patients(spark)
    all_inserts, all_deletes = get_inserts_and_deletes(
        record_new_decisions(patients, requests, journal_dir)
    )

    updates = materialize(get_state_changes(store.read_predictions(spark), marks))
    inserts = materialize(
        all_inserts.join(all_deletes, "record_id", "left_anti").join(
            patients, "record_id", "left_anti"
        )
    )
    deletes = materialize(all_deletes.join(patients, "record_id", "left_semi"))
    counts = {UPDATE: updates.count(), INSERT: inserts.count(), DELETE: deletes.count()}
    if counts[UPDATE]:
        store.set_examined(updates.drop("patient_id"))
    if counts[INSERT] or counts[DELETE]:
        store.change_patients(inserts, deletes)

    def build_change_records(
        df: DataFrame,
        collection: str,
        document_id_expr: str,
        action: str,
        *extra_columns: str,
    ) -> DataFrame:
        metadata_exprs = (
            f"'{collection}' AS collection",
            f"{document_id_expr} AS document_id",
            f"'{action}' AS action",
        )
        return df.selectExpr(*metadata_exprs, "patient_id", *extra_columns)

    patient_changes = build_change_records(
        inserts, "patients", "'request:' || request_id", INSERT
    ).union(build_change_records(deletes, "patients", "record_id", DELETE))
    prediction_changes = build_change_records(
        updates, "predictions", "prediction_id", UPDATE, "examined", "examined_at"
    )
    return WriteBackResult(
        prediction_changes.unionByName(patient_changes, allowMissingColumns=True),
        counts,
    )
