"""Streaming counts and rankings that are up to date and queryable after every micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.functions.measures import sum_columns
from shoptrail.functions.times import HOUR
from shoptrail.operators.cleaning import events_from_messages
from shoptrail.operators.dashboard import (
    RANKING_LENGTH,
    Ranking,
    event_kpis,
    event_kpis_from_counts,
    aggregate_event_counts,
)
from shoptrail.operators.sketches import approx_daily_visitors
from shoptrail.operators.traffic import hourly_counts, is_late, sliding_category_sales
from shoptrail.plans.scratch import cached
from shoptrail.schema import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TRACED_EVENT_SCHEMA,
)
from shoptrail.sources.tables import AppendTable, KeyedTable, VersionedTable
from shoptrail.streaming.runner import StreamRunner


def start_aggregate_stream(
    aggregate: DataFrame, table: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Write a streaming aggregate to a table by upserting the groups updated in each batch.

    Rows hold totals rather than increments, so replaying a batch is idempotent.
    """
    return runner.maintain(
        table, aggregate, lambda updates, _: table.upsert(updates), "update"
    )


def kpi_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the single-row table of all-time event counts."""
    return VersionedTable(spark, path, "views long, carts long, purchases long")


def start_event_kpis_stream(
    events: DataFrame, history: DataFrame, totals: VersionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain view, cart and purchase counts across ``history`` and the stream.

    ``history`` is the output of ``aggregate_event_counts``. It is read only on the first start,
    and its totals are stored with the checkpoint.
    """
    baseline = kpi_table(totals.spark, f"{runner.checkpoint}/history")
    if not runner.has_started(totals.spark):
        baseline.replace(event_kpis_from_counts(history))
        totals.replace(baseline.read())

    def write_batch(batch: DataFrame, _: str) -> None:
        totals.replace(
            batch.unionByName(baseline.read()).agg(*sum_columns(*batch.columns))
        )

    return runner.maintain(totals, event_kpis(events), write_batch, "complete")


def leader_table(spark: SparkSession, path: str, ranking: Ranking) -> VersionedTable:
    """Open a ranking's top-N table. It stores raw keys; use ``ranking.labelled`` for display."""
    key_schema = StructType([EVENT_SCHEMA[key] for key in ranking.keys])
    schema = key_schema.add(ranking.count_column, "long").add("place", "integer")
    return VersionedTable(spark, path, schema)


def start_ranking_stream(
    events: DataFrame,
    ranking: Ranking,
    top_n_table: VersionedTable,
    runner: StreamRunner,
    n: int = RANKING_LENGTH,
) -> StreamingQuery:
    """Maintain the top ``n`` groups of a ranking. ``n`` must not change for a given checkpoint.

    Counts only increase, so the new top ``n`` can only come from the previous top ``n`` and the
    groups updated in this batch. No other groups need to be read.
    """
    count_column = ranking.count_column

    def write_batch(updates: DataFrame, _: str) -> None:
        candidates = top_n_table.read().drop("place").unionByName(updates)
        counts = candidates.groupBy(*ranking.keys).agg(
            F.max(count_column).alias(count_column)
        )
        top_n_table.replace(ranking.leaders(counts, n))

    return runner.maintain(top_n_table, ranking.count(events), write_batch, "update")


def tally_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the counts table for ``event_panels``: events by type, purchases by brand and product."""
    schema = "event_type string, brand string, product_id long, event_count long"
    return KeyedTable(spark, path, schema, ["event_type", "brand", "product_id"])


def keep_event_tallies(
    events: DataFrame, tallies: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the event counts and both rankings from a single read of the topic."""
    return start_aggregate_stream(aggregate_event_counts(events), tallies, runner)


def hourly_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of on-time and late event counts per UTC hour and event type."""
    schema = (
        "hour_start timestamp, event_type string, on_time_events long, late_events long"
    )
    return KeyedTable(spark, path, schema, ["hour_start", "event_type"])


def open_late_event_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table of late-arriving events, with their source metadata and arrival time."""
    return AppendTable(
        spark, path, StructType([MESSAGE_SCHEMA["msg_time"], *TRACED_EVENT_SCHEMA])
    )


def start_hourly_counts_stream(
    messages: DataFrame,
    counts: KeyedTable,
    late_events: AppendTable,
    runner: StreamRunner,
    allowed_lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Count events per hour and type, copying those beyond ``allowed_lateness`` to a side table."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*counts.keys).agg(
            *sum_columns("on_time_events", "late_events")
        )

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            late_events.append(batch.where(is_late(allowed_lateness)), batch_name)
            counts.merge(hourly_counts(batch, allowed_lateness), sum_counts, batch_name)

    events = events_from_messages(messages, keep=["msg_time", *MESSAGE_ID_COLUMNS])
    return runner.maintain(counts, events, write_batch)


def category_sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of purchases and revenue per sliding window and category."""
    schema = """
        window_start timestamp, window_end timestamp, category_code string,
        purchases long, revenue double
    """
    return KeyedTable(spark, path, schema, ["window_start", "category_code"])


def keep_category_sales(
    events: DataFrame, sales: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain sales per category over a one-hour window that slides every 15 minutes."""
    return start_aggregate_stream(sliding_category_sales(events), sales, runner)


def visitor_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of event counts and approximate distinct users and sessions per UTC date."""
    schema = (
        "event_date date, event_count long, approx_users long, approx_sessions long"
    )
    return KeyedTable(spark, path, schema, ["event_date"])


def keep_daily_visitors(
    events: DataFrame, visitors: KeyedTable, runner: StreamRunner
) -> StreamingQuery:
    """Maintain approximate daily user and session counts. State is two small sketches per day."""
    return start_aggregate_stream(approx_daily_visitors(events), visitors, runner)
