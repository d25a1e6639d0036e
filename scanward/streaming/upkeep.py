"""Small-file compaction to keep reads fast on tables written by long-running streams."""

from pyspark.sql import SparkSession

from scanward.jobs.dead_letters import DeadLetterQueue
from scanward.sources.store import Store
from scanward.sources.tables import Table
from scanward.streaming.cases import ExaminedState, HighRiskAlerts, OverdueCases
from scanward.streaming.keyed import UpsertTable
from scanward.streaming.latency import ScoringLatency
from scanward.streaming.scoring import ScoringStream
from scanward.streaming.topic_monitors import (
    FirstAnnouncements,
    HourlyIntake,
    PatientVisits,
)
from scanward.streaming.worklist import LiveWorklist

_APPEND_JOBS = (
    ScoringStream,
    ExaminedState,
    HighRiskAlerts,
    OverdueCases,
    LiveWorklist,
    HourlyIntake,
    FirstAnnouncements,
    PatientVisits,
    ScoringLatency,
)


def compact_stream_tables(spark: SparkSession, output_dir: str) -> None:
    """Compact the streaming tables and change logs in `output_dir`. Safe to call while the streams are running."""
    jobs = [job_class(spark, output_dir) for job_class in _APPEND_JOBS]
    tables = [
        attr
        for job in jobs
        for attr in vars(job).values()
        if isinstance(attr, Table | UpsertTable)
    ]
    attempts_table = DeadLetterQueue(ScoringStream(spark, output_dir)).attempts
    for table in (*tables, attempts_table, *Store(spark, output_dir).logs.values()):
        table.compact()
