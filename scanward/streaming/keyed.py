"""Upsert sink for streaming queries in update output mode."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scanward.operators.ordering import last_per_key
from scanward.sources.tables import get_table


class UpsertTable:
    """A merge-on-read table: each batch appends its updated rows, and reads return the latest row per `key`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
    ):
        self._table = get_table(spark, folder, name, f"{schema}, written_at bigint")
        self._key = key

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self._table.append(
            df.withColumn("written_at", lit(time.time_ns())), tag
        ).drop("written_at")

    def read(self) -> DataFrame:
        df = self._table.read()
        return (self._latest(df) if len(self._table.tags()) > 1 else df).drop(
            "written_at"
        )

    def compact(self) -> None:
        self._table.compact(self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._key, ["written_at"])
