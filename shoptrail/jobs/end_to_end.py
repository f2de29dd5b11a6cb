"""Run the end-to-end pipeline from CSV exports to dashboard metrics."""

from pyspark.sql import DataFrame

from shoptrail.jobs.publishing import publish_exports
from shoptrail.jobs.refresh import refresh_dashboard
from shoptrail.operators.sessions import session_summary
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.tables import KeyedTable
from shoptrail.sources.topics import Topic
from shoptrail.streaming.ingest import ingest_events
from shoptrail.streaming.runner import StreamRunner


def run_dashboard_pipeline(
    lines: DataFrame,
    topic: Topic,
    events: EventTable,
    summary: KeyedTable,
    checkpoint: str,
) -> DataFrame:
    """Publish the exports, ingest new messages, rebuild the summary and return dashboard metrics.

    Publishing is the only stage that is not idempotent, so pass new exports only.
    """
    publish_exports(lines, topic)
    ingest_events(topic.stream(), events, StreamRunner(checkpoint)).awaitTermination()
    summary.replace(session_summary(events.read()))
    return refresh_dashboard(events, summary.read())
