"""Runs the dashboard and alert queries together on a store's change stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from scanward.operators.statistics import ALL
from scanward.sources.store import Store
from scanward.streaming.cases import HighRiskAlerts
from scanward.streaming.dashboard import PUBLISH_INTERVAL, DashboardStatistics


class StoreMonitor:
    """Maintains the `dashboard_statistics` and `high_risk_alerts` tables and their checkpoints in `output_dir`.

    Contact details for alerts come from the patient registry of `contacts`, which defaults to `store`.
    """

    def __init__(self, store: Store, output_dir: str, contacts: Store | None = None):
        self.store = store
        self.contacts = contacts or store
        self.output_dir = output_dir
        self.dashboard = DashboardStatistics(store.spark, output_dir)
        self.alerts = HighRiskAlerts(store.spark, output_dir)

    def start(
        self, interval: str | None = PUBLISH_INTERVAL, as_of: datetime | None = None
    ) -> list[StreamingQuery]:
        change_stream = self.store.follow_predictions()
        return [
            self.dashboard.start(
                change_stream, self._checkpoint(self.dashboard), interval, as_of
            ),
            self.alerts.start(
                change_stream,
                self.contacts.patients,
                self._checkpoint(self.alerts),
                interval,
            ),
        ]

    def run(
        self, interval: str | None = PUBLISH_INTERVAL, as_of: datetime | None = None
    ) -> None:
        """Run both queries until stopped, or until caught up if `interval` is None. If either fails, stop both."""
        queries = self.start(interval, as_of)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        """Return the latest published statistics, plus the total alert count as the 'alerts' metric."""
        alert_count_df = self.alerts.read().agg(lit("alerts"), lit(ALL), count("*"))
        return self.dashboard.read().union(alert_count_df)

    def _checkpoint(self, job: object) -> str:
        return f"{self.output_dir}/checkpoints/{type(job).__name__}"
