"""A data folder's results store and patient registry, with their change logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from scanward import schemas
from scanward.arguments import require_one_of
from scanward.operators import changes
from scanward.operators.cases import may_have_failed
from scanward.operators.marks import has_valid_id
from scanward.operators.narrowing import KeyFilter
from scanward.sources.filesystem import escape_glob
from scanward.sources.tables import Table, get_existing_table, get_table
from scanward.workspace import materialize

PREDICTIONS, PATIENTS = COLLECTIONS = tuple(changes.CHANGE_LOGS)

# Uploads have random names, so min/max statistics cannot prune files for a lookup by name. A Bloom filter can.
# Parquet picks the smallest candidate size (2 KiB to 4 MiB) that is sufficient for each row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#image_index": True,
    "parquet.bloom.filter.fpp#image_index": 0.001,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#image_index": 12,
    "parquet.bloom.filter.max.bytes": 4 * 1024 * 1024,
}


class Store:
    """Stores immutable documents with append-only change logs; see `operators.changes`.

    Each update is atomic because it appends a single batch to a single log. Scoring jobs may append results at any
    time, but only one job at a time may write changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.stored = {
            PREDICTIONS: get_table(
                spark, folder, PREDICTIONS, schemas.RESULTS, **_BLOOM_FILTER_OPTIONS
            ),
            PATIENTS: get_table(spark, folder, PATIENTS),
        }
        self.logs = {
            name: get_table(spark, folder, log.name, log.schema)
            for name, log in changes.CHANGE_LOGS.items()
        }

    def start_with(self, collection: str, documents: DataFrame) -> "Store":
        """Seed a collection with `documents`, unless it already exists."""
        if not self.stored[collection].exists():
            self.stored[collection].append(documents)
        return self

    def start_from(self, data_dir: str, *collections: str) -> "Store":
        """Seed `collections` from the current documents in `data_dir`, skipping collections that already exist."""
        for collection in collections:
            if not self.stored[collection].exists():
                self.start_with(
                    collection, Store(self.spark, data_dir).export(collection)
                )
        return self

    def predictions(self) -> DataFrame:
        """Return the latest state of all predictions, with their provenance, `last_mark` and `mark_count`."""
        return changes.current_predictions(
            self.stored[PREDICTIONS].read(), self._log(PREDICTIONS)
        )

    def predictions_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up current predictions by `prediction_id`, with minimal extra scanning.

        `keys_df` must be materialized. The result may be a superset of the requested predictions.
        """
        return self._current(KeyFilter(keys_df, "prediction_id"))

    def possible_failures(self) -> DataFrame:
        """Return `prediction_id`, `hdfs_path` and the latest `predicted_label` for a superset of failed predictions.

        Candidates are filtered before changes are applied, to avoid shuffling the marks or the rest of the store.
        """
        base = self.stored[PREDICTIONS].read()
        log = self._log(PREDICTIONS).filter(col("action") != changes.MARK)
        candidates = base.filter(may_have_failed())
        relabelled = log.filter(may_have_failed())
        if not relabelled.isEmpty():
            candidates = candidates.union(
                KeyFilter(relabelled, "prediction_id").narrow(
                    base.filter(~may_have_failed())
                )
            )
        return changes.current_predictions(candidates, log).select(
            "prediction_id", "hdfs_path", "predicted_label"
        )

    def patients(self) -> DataFrame:
        return changes.current_patients(
            self.stored[PATIENTS].read(), self._log(PATIENTS)
        )

    def export(self, collection: str, as_of: datetime | None = None) -> DataFrame:
        """Return a snapshot of a collection at `as_of` (default: latest), with the merged schema of all its files."""
        require_one_of("collection", collection, COLLECTIONS)
        table = get_existing_table(self.spark, self.folder, collection)
        inferred = self.spark.read.parquet(
            escape_glob(table.path), mergeSchema=True, recursiveFileLookup=True
        ).schema
        schema = StructType.fromDDL(table.schema)
        schema = StructType(
            [*schema, *(field for field in inferred if field.name not in schema.names)]
        )
        log = self._log(collection).filter(changes.is_effective_at(as_of))
        # Read the original batches, because compacted files contain only the declared columns.
        full_table = Table(self.spark, table.path, schema.toDDL())
        tags = table.tags()
        df = changes.CHANGE_LOGS[collection].apply(
            full_table.read_batches(tags) if tags else full_table.read(), log
        )
        return df.drop(*set(df.columns) - set(schema.names))

    def net_changes(self, since: datetime, until: datetime | None = None) -> DataFrame:
        """Compute the net changes to predictions between `since` and `until`; see `changes.compute_net_changes`.

        Only predictions with a change record in that interval are fetched and shuffled.
        """
        base = self.stored[PREDICTIONS].read()
        log = self._log(PREDICTIONS)
        keys = KeyFilter(
            log.filter(
                changes.is_effective_at(until) & ~changes.is_effective_at(since)
            ),
            "prediction_id",
        )
        return changes.compute_net_changes(
            keys.narrow(base), keys.narrow(log), since, until
        )

    def history(self) -> DataFrame:
        """Return one row per document version with its validity interval (SCD Type 2)."""
        prediction_history, patient_history = (
            build_history(self.stored[name].read(), self._log(name)).select(
                lit(name).alias("collection"), "*"
            )
            for name, build_history in (
                (PREDICTIONS, changes.prediction_history),
                (PATIENTS, changes.patient_history),
            )
        )
        return prediction_history.unionByName(patient_history, allowMissingColumns=True)

    def follow_predictions(self) -> DataFrame:
        """Stream new and changed predictions as signed versions; see `changes.build_signed_versions`."""
        return changes.build_signed_versions(
            self.stored[PREDICTIONS].stream(), self.logs[PREDICTIONS].stream()
        )

    def record(self, change_records: DataFrame) -> int:
        """Append records from `changes.build_prediction_changes` to the change log and return their count.

        The records must be based on the current predictions, with at most one record per prediction.
        """
        return self.logs[PREDICTIONS].append_any(change_records)

    def record_marks(self, marks: DataFrame) -> int:
        """Log the marks that match a prediction and are not already logged, and return their count."""
        valid_marks = marks.select(
            *schemas.column_names(schemas.EXAMINED_MARKS)
        ).filter(has_valid_id())
        new_marks = materialize(
            valid_marks.distinct().join(self._log(PREDICTIONS), "mark_id", "left_anti")
        )
        keys = KeyFilter(new_marks, "prediction_id")
        return keys.count and self.record(
            changes.build_mark_changes(self._current(keys), new_marks)
        )

    def record_labels(self, labels: DataFrame) -> int:
        """Relabel predictions from materialized `labels` (prediction_id, new_label) and return the number changed."""
        keys = KeyFilter(labels, "prediction_id")
        labelled = changes.with_before_state(self._current(keys)).join(
            labels, "prediction_id"
        )
        updated = labelled.withColumn("predicted_label", col("new_label"))
        return keys.count and self.record(
            changes.build_prediction_changes(updated, changes.RELABEL)
        )

    def record_patients(
        self, inserted: DataFrame, deleted: DataFrame | None = None
    ) -> int:
        """Log the patient inserts and deletes that are not already logged, and return their count."""
        records = changes.build_patient_changes(inserted, deleted)
        return self.logs[PATIENTS].append_any(
            records.join(self._log(PATIENTS), ["record_id", "action"], "left_anti")
        )

    def _current(self, keys: KeyFilter) -> DataFrame:
        """Return a superset of the current predictions matching `keys`.

        The rest of the store is not shuffled, and most of it is not scanned.
        """
        base = self.stored[PREDICTIONS].read()
        log = self._log(PREDICTIONS)
        return changes.current_predictions(keys.narrow(base), keys.narrow(log))

    def _log(self, collection: str) -> DataFrame:
        log = self.logs[collection]
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
        return log.read() if log.exists() else log.read().limit(0)
