"""Streaming sessions and visits that are never finalized, so late events always update them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.cleaning import drop_nulls
from shoptrail.operators.sessions import session_totals
from shoptrail.operators.visits import INACTIVITY_TIMEOUT, activity_spans, merge_spans
from shoptrail.plans.pruning import build_span_pruning_filter
from shoptrail.plans.scratch import materialize
from shoptrail.sources.tables import KeyedTable
from shoptrail.streaming.metrics import start_aggregate_stream
from shoptrail.streaming.runner import StreamRunner


def start_session_summary_stream(
    events: DataFrame,
    totals: KeyedTable,
    runner: StreamRunner,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert totals for each session and user updated in a batch, without reading stored rows.

    ``summary_of_totals`` derives the session summary by aggregating across users at read time, so
    one new event never rewrites every row of a shared session. ``history`` contains the events
    that predate the stream and is read only on the first start.
    """
    if history is not None and not runner.has_started(totals.spark):
        totals.replace(session_totals(history).withColumn("is_history", F.lit(True)))
    stream_totals = session_totals(events).withColumn("is_history", F.lit(False))
    return start_aggregate_stream(stream_totals, totals, runner.with_large_state())


def visit_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of user visits."""
    schema = """
        user_id long, visit_start timestamp, visit_end timestamp, event_count long, purchases long
    """
    return KeyedTable(
        spark, path, schema, ["user_id", "visit_start"], cluster_by="visit_start"
    )


def keep_user_visits(
    events: DataFrame,
    visits: KeyedTable,
    runner: StreamRunner,
    pause: timedelta = INACTIVITY_TIMEOUT,
) -> StreamingQuery:
    """Sessionize each user's events into visits by inactivity gap, ignoring session IDs.

    A late event can move a visit's start or merge two visits; superseded rows are deleted. Each
    batch reads only the stored visits for its users near the dates it covers.
    """

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        spans = activity_spans(batch, ["user_id"], pause)
        if not visits.exists():
            visits.upsert(merge_spans(spans, ["user_id"], pause), batch_name)
            return
        spans = materialize(spans)
        pruning_filter = build_span_pruning_filter(
            spans, "visit_start", "visit_end", pause
        )
        stored = materialize(
            visits.read_matching(spans.select("user_id"), within=pruning_filter)
        )
        merged = merge_spans(stored.unionByName(spans), ["user_id"], pause)
        visits.upsert(
            _get_changed_visits(stored, merged),
            batch_name,
            delete_where=F.isnull("event_count"),
        )

    return runner.maintain(visits, drop_nulls(events, "user_id"), write_batch)


def _get_changed_visits(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Return new and updated visits, plus tombstones (null counts) for those merged into others."""
    join_keys = ["user_id", "visit_start"]
    previous = stored.selectExpr(
        *join_keys, "visit_end AS stored_end", "event_count AS stored_count"
    )
    return (
        merged.join(previous, join_keys, "full")
        .where("event_count IS DISTINCT FROM stored_count")
        .withColumn("visit_end", F.coalesce("visit_end", "stored_end"))
    )
