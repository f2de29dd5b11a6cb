"""Tables updated by the ``live`` command and read by the ``show`` command."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.jobs.retention import read_expired_totals
from shoptrail.operators.cleaning import events_from_messages, events_of_types
from shoptrail.operators.dashboard import (
    Ranking,
    brand_ranking,
    event_panels,
    aggregate_event_counts,
    product_ranking,
)
from shoptrail.operators.sessions import summary_of_totals
from shoptrail.schema import CART, PURCHASE, TRACED_EVENT_SCHEMA
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.tables import (
    AppendTable,
    KeyedTable,
    VersionedTable,
    session_totals_table,
)
from shoptrail.sources.warehouse import LIVE_SESSIONS, Warehouse
from shoptrail.streaming import ingest, metrics, reminders, sessions
from shoptrail.streaming.runner import StreamRunner


@dataclass(frozen=True)
class LiveTable[Table]:
    """Callbacks to open a live table, start its streaming query, and format its rows for output."""

    open: Callable[[SparkSession, str], Table]
    keep: Callable[[Warehouse, Table, StreamRunner], StreamingQuery]
    present: Callable[[DataFrame], DataFrame] = lambda df: df


def _read_event_stream(shop: Warehouse, *event_types: str) -> DataFrame:
    """Stream events from the topic. Pass ``event_types`` to avoid decoding other types."""
    stream = shop.topic().stream()
    return (
        events_of_types(stream, *event_types)
        if event_types
        else events_from_messages(stream)
    )


def _make_stream_starter[Table](
    start_stream: Callable[[DataFrame, Table, StreamRunner], StreamingQuery],
    *event_types: str,
) -> Callable[[Warehouse, Table, StreamRunner], StreamingQuery]:
    return lambda shop, table, runner: start_stream(
        _read_event_stream(shop, *event_types), table, runner
    )


def _make_leaderboard_table(ranking: Ranking) -> LiveTable[VersionedTable]:
    def start_stream(
        shop: Warehouse, table: VersionedTable, runner: StreamRunner
    ) -> StreamingQuery:
        return metrics.start_ranking_stream(
            _read_event_stream(shop, ranking.event_type), ranking, table, runner
        )

    return LiveTable(
        partial(metrics.leader_table, ranking=ranking), start_stream, ranking.labelled
    )


def _read_history_and_new_events(
    shop: Warehouse, runner: StreamRunner
) -> tuple[DataFrame, DataFrame]:
    """Return all stored events and a stream of the events not yet stored."""
    stored_events = shop.event_table().with_schema(TRACED_EVENT_SCHEMA).read()
    new_messages = ingest.messages_after(shop.topic().stream(), stored_events, runner)
    return stored_events, events_from_messages(new_messages)


def _start_kpi_stream(
    shop: Warehouse, table: VersionedTable, runner: StreamRunner
) -> StreamingQuery:
    stored_events, new_events = _read_history_and_new_events(shop, runner)
    history = aggregate_event_counts(stored_events).unionByName(
        read_expired_totals(shop.event_table())
    )
    return metrics.start_event_kpis_stream(new_events, history, table, runner)


def _start_session_stream(
    shop: Warehouse, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    stored_events, new_events = _read_history_and_new_events(shop, runner)
    return sessions.start_session_summary_stream(
        new_events, table, runner, history=stored_events
    )


def _start_hourly_count_stream(
    shop: Warehouse, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    late_events = metrics.open_late_event_table(shop.spark, shop.locate("late_events"))
    return metrics.start_hourly_counts_stream(
        shop.topic().stream(), table, late_events, runner
    )


def _start_dedup_stream(
    shop: Warehouse, table: AppendTable, runner: StreamRunner
) -> StreamingQuery:
    return ingest.ingest_without_resends(shop.topic().stream(), table, runner)


def _start_repair_stream(
    shop: Warehouse, table: AppendTable, runner: StreamRunner
) -> StreamingQuery:
    return ingest.repair_events(
        shop.topic().stream(), shop.event_table().read(), table, runner
    )


LIVE_TABLES: dict[str, LiveTable] = {
    "event_kpis": LiveTable(metrics.kpi_table, _start_kpi_stream),
    "top_brands": _make_leaderboard_table(brand_ranking()),
    "top_products": _make_leaderboard_table(product_ranking()),
    "event_panels": LiveTable(
        metrics.tally_table,
        _make_stream_starter(metrics.keep_event_tallies),
        event_panels,
    ),
    "hourly_counts": LiveTable(metrics.hourly_count_table, _start_hourly_count_stream),
    "category_sales": LiveTable(
        metrics.category_sales_table,
        _make_stream_starter(metrics.keep_category_sales, PURCHASE),
    ),
    "daily_visitors": LiveTable(
        metrics.visitor_table, _make_stream_starter(metrics.keep_daily_visitors)
    ),
    LIVE_SESSIONS: LiveTable(
        session_totals_table, _start_session_stream, summary_of_totals
    ),
    "user_visits": LiveTable(
        sessions.visit_table, _make_stream_starter(sessions.keep_user_visits)
    ),
    "cart_reminders": LiveTable(
        reminders.reminder_table,
        _make_stream_starter(reminders.keep_cart_reminders, CART, PURCHASE),
    ),
    "unique_events": LiveTable(EventTable, _start_dedup_stream),
    "repaired_events": LiveTable(ingest.repaired_table, _start_repair_stream),
}
