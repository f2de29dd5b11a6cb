"""The warehouse folder that jobs write shop data to, and its table layout."""

from pyspark.sql import DataFrame

from shoptrail.operators.sessions import summary_of_totals
from shoptrail.schema import EVENTS_TABLE, SUMMARY_TABLE
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import KeyedTable, session_totals_table, summary_table
from shoptrail.sources.topics import FolderTopic, Topic, get_configured_topic

LIVE_SESSIONS = "sessions"


class Warehouse(ShopData):
    """The tables for one shop. Any named query can run against the folder the jobs populate."""

    def topic(self) -> Topic:
        """Return the configured Kafka topic, falling back to a folder topic in the warehouse."""
        topic_path = self.locate("event_messages")
        return get_configured_topic(self.spark) or FolderTopic(self.spark, topic_path)

    def summary_table(self) -> KeyedTable:
        """Open the session summary table."""
        return summary_table(self.spark, self.locate(SUMMARY_TABLE))

    def summary(self) -> DataFrame | None:
        """Return the rebuilt or live summary, whichever was written last, or None if neither exists."""
        live_table = session_totals_table(self.spark, self.locate(LIVE_SESSIONS))
        existing_tables = [
            table for table in (self.summary_table(), live_table) if table.exists()
        ]
        if not existing_tables:
            return None
        latest = max(existing_tables, key=KeyedTable.last_write_time)
        return (
            summary_of_totals(live_table.read())
            if latest is live_table
            else latest.read()
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.path}/progress/{job_name}"

    def views(self) -> dict[str, DataFrame]:
        """Return the existing tables that analysts can query, keyed by SQL view name."""
        views = {EVENTS_TABLE: self.event_table().read(), SUMMARY_TABLE: self.summary()}
        return {name: df for name, df in views.items() if df is not None}
