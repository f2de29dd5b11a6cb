"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.cleaning import events_from_messages, events_of_types
from shoptrail.operators.dashboard import (
    Ranking,
    brand_ranking,
    event_panels,
    aggregate_event_counts,
    product_ranking,
)
from shoptrail.operators.sessions import summary_of_totals
from shoptrail.plans.scratch import new_scratch_path
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.dashboard import (
    BRAND_PANEL,
    COUNT_PANEL,
    EVENT_PANELS,
    PRODUCT_PANEL,
)
from shoptrail.schema import CART, MESSAGE_ID_COLUMNS, PURCHASE
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import session_totals_table
from shoptrail.streaming import ingest, metrics, reminders, sessions
from shoptrail.streaming.runner import create_temp_runner


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_from_messages(ShopData(spark, data_dir).message_stream())


def _run_live_ranking(
    spark: SparkSession, data_dir: str, ranking: Ranking
) -> DataFrame:
    sink = metrics.leader_table(spark, new_scratch_path(spark, "leaders"), ranking)
    events_df = events_of_types(
        ShopData(spark, data_dir).message_stream(), ranking.event_type
    )
    metrics.start_ranking_stream(
        events_df, ranking, sink, create_temp_runner(spark)
    ).awaitTermination()
    return ranking.labelled(sink.read())


def live_event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time views, cart additions and purchases across stored and streamed events."""
    sink = metrics.kpi_table(spark, new_scratch_path(spark, "totals"))
    events_df = _read_event_stream(spark, data_dir)
    historical_counts = aggregate_event_counts(ShopData(spark, data_dir).events())
    metrics.start_event_kpis_stream(
        events_df, historical_counts, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()


LIVE_EVENT_KPIS_SQL = f"WITH {sql.STORED_AND_STREAMED_EVENTS} {COUNT_PANEL}"


def live_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by streamed purchases, re-ranked after each micro-batch."""
    return _run_live_ranking(spark, data_dir, brand_ranking())


LIVE_TOP_BRANDS_SQL = f"WITH {sql.STREAMED_EVENTS} {BRAND_PANEL}"


def live_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by streamed purchases, re-ranked after each micro-batch."""
    return _run_live_ranking(spark, data_dir, product_ranking())


LIVE_TOP_PRODUCTS_SQL = f"WITH {sql.STREAMED_EVENTS} {PRODUCT_PANEL}"


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's three event panels from the topic with a single streaming query."""
    sink = metrics.tally_table(spark, new_scratch_path(spark, "tallies"))
    events_df = _read_event_stream(spark, data_dir)
    metrics.keep_event_tallies(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return event_panels(sink.read())


LIVE_METRICS_SQL = f"WITH {sql.STREAMED_EVENTS} {EVENT_PANELS}"


def live_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session summary from streamed events using upserts instead of full rebuilds."""
    sink = session_totals_table(spark, new_scratch_path(spark, "summary"))
    events_df = _read_event_stream(spark, data_dir)
    sessions.start_session_summary_stream(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return summary_of_totals(sink.read())


LIVE_SESSION_SUMMARY_SQL = (
    f"WITH {sql.STREAMED_EVENTS}, {sql.SUMMARY_CTE} SELECT * FROM summary"
)


def live_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events into visits by inactivity gap, not session ID."""
    sink = sessions.visit_table(spark, new_scratch_path(spark, "visits"))
    events_df = _read_event_stream(spark, data_dir)
    sessions.keep_user_visits(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()


LIVE_USER_VISITS_SQL = f"""
WITH {sql.STREAMED_EVENTS}, {sql.visits("user_id", "user_id IS NOT NULL")}
SELECT * EXCLUDE (visit_no) FROM visits
"""


def live_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and type, with a separate count for events over an hour late."""
    count_sink = metrics.hourly_count_table(
        spark, new_scratch_path(spark, "hourly_counts")
    )
    late_sink = metrics.open_late_event_table(
        spark, new_scratch_path(spark, "late_events")
    )
    messages_df = ShopData(spark, data_dir).message_stream()
    metrics.start_hourly_counts_stream(
        messages_df, count_sink, late_sink, create_temp_runner(spark)
    ).awaitTermination()
    return count_sink.read()


LIVE_HOURLY_COUNTS_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT date_trunc('hour', event_time) AS hour_start, event_type,
    count(*) FILTER (msg_time <= event_time + INTERVAL 1 HOUR) AS on_time_events,
    count(*) FILTER (msg_time > event_time + INTERVAL 1 HOUR) AS late_events
FROM streamed WHERE event_time IS NOT NULL GROUP BY ALL
"""


def live_sliding_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored events and sum category sales over 1-hour windows sliding every 15 minutes."""
    sink = metrics.category_sales_table(
        spark, new_scratch_path(spark, "category_sales")
    )
    events_df = ShopData(spark, data_dir).event_stream()
    metrics.keep_category_sales(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()


LIVE_SLIDING_CATEGORY_SALES_SQL = f"""
WITH {sql.STORED_EVENTS},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category_code,
    {sql.PURCHASES}, {sql.REVENUE}
FROM windowed GROUP BY ALL
"""


def live_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed cart additions that the user did not purchase within 30 minutes."""
    sink = reminders.reminder_table(spark, new_scratch_path(spark, "reminders"))
    events_df = events_of_types(
        ShopData(spark, data_dir).message_stream(), CART, PURCHASE
    )
    reminders.keep_cart_reminders(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()


LIVE_CART_REMINDERS_SQL = f"""
WITH {sql.STREAMED_EVENTS},
carts AS (
    SELECT DISTINCT user_id, product_id, event_time AS cart_time,
        event_time + INTERVAL 30 MINUTE AS due_time
    FROM ev
    WHERE event_type = 'cart' AND COLUMNS(['user_id', 'product_id', 'event_time']) IS NOT NULL
)
SELECT * FROM carts c
WHERE NOT EXISTS (
    FROM ev
    WHERE event_type = 'purchase' AND user_id = c.user_id AND product_id = c.product_id
        AND event_time BETWEEN c.cart_time AND c.due_time
)
"""


def live_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed events, deduplicated by message payload."""
    sink = EventTable(spark, new_scratch_path(spark, "feed"))
    messages_df = ShopData(spark, data_dir).message_stream()
    ingest.ingest_without_resends(
        messages_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()


LIVE_DROP_RESENT_MESSAGES_SQL = f"""
WITH {sql.STREAMED_CTES} SELECT DISTINCT ON (msg_value) {sql.COLUMNS} FROM streamed
"""


def live_repair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete streamed events with brand or category imputed from stored events."""
    data = ShopData(spark, data_dir)
    sink = ingest.repaired_table(spark, new_scratch_path(spark, "repaired"))
    runner = create_temp_runner(spark)
    ingest.repair_events(
        data.message_stream(), data.events(), sink, runner
    ).awaitTermination()
    return sink.read().select(
        *MESSAGE_ID_COLUMNS,
        "event_time",
        "event_type",
        "product_id",
        "category_code",
        "brand",
        "filled",
    )


LIVE_REPAIR_EVENTS_SQL = f"""
WITH {sql.STREAMED_CTES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, category_code) AS code_rows,
        count(*) OVER (PARTITION BY product_id, brand) AS brand_rows
    FROM shop_events
),
usual AS (
    SELECT product_id, first(category_code ORDER BY -code_rows, category_code) AS usual_code,
        first(brand ORDER BY -brand_rows, brand) AS usual_brand
    FROM counted GROUP BY ALL
),
incomplete AS (
    SELECT *, {sql.HAS_CATEGORY} AS has_code, {sql.HAS_BRAND} AS has_brand
    FROM decoded WHERE NOT {sql.IS_COMPLETE}
)
SELECT msg_partition, msg_offset, event_time, event_type, product_id,
    if(has_code, category_code, usual_code) AS category_code,
    if(has_brand, brand, usual_brand) AS brand,
    CASE WHEN has_code THEN 'brand' WHEN has_brand THEN 'category' ELSE 'both' END AS filled
FROM incomplete JOIN usual USING (product_id)
"""


def live_approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per day, with approximate distinct user and session counts."""
    sink = metrics.visitor_table(spark, new_scratch_path(spark, "visitors"))
    events_df = _read_event_stream(spark, data_dir)
    metrics.keep_daily_visitors(
        events_df, sink, create_temp_runner(spark)
    ).awaitTermination()
    return sink.read()
