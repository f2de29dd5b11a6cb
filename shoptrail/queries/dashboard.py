"""Queries for the dashboard and its panels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.end_to_end import run_dashboard_pipeline
from shoptrail.jobs.refresh import refresh_dashboard, refresh_from_database
from shoptrail.jobs.summary import rebuild_summary, rebuild_summary_in_database
from shoptrail.operators import dashboard, sessions
from shoptrail.plans.scratch import materialize, new_scratch_path
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.database import trial_tables
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import summary_table
from shoptrail.sources.topics import FolderTopic
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.ingest import ingest_events, ingest_into_database
from shoptrail.streaming.runner import create_temp_runner

# SQL for each panel. These fragments read from the ``ev`` and ``summary`` CTEs.
COUNT_PANEL = f"SELECT {sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES} FROM ev"

SESSION_MEASURES = """
    avg(session_duration_minutes) AS avg_duration_minutes, count(*) AS total_sessions,
    coalesce(100 * avg(has_purchase_event::INT), 0) AS conversion_rate
"""

SESSION_PANEL = f"SELECT {SESSION_MEASURES} FROM summary"

BRAND_PANEL = f"""
SELECT place::INT AS place, {sql.BRAND_LABEL} AS brand, purchase_count
FROM (
    SELECT brand, count(*) AS purchase_count, row_number() OVER (ORDER BY -count(*), brand) AS place
    FROM ev WHERE event_type = 'purchase' GROUP BY brand
)
WHERE place <= 10
"""

PRODUCT_PANEL = """
SELECT row_number() OVER (ORDER BY -count(*), brand, product_id NULLS LAST)::INT AS place,
    format('{} - {}', brand, product_id) AS product_label, count(*) AS purchase_count
FROM ev WHERE event_type = 'purchase' GROUP BY brand, product_id
QUALIFY place <= 10
"""

BUCKETED_SESSIONS = """
SELECT *,
    5 - len(list_filter([1, 5, 15, 30], lambda edge: session_duration_minutes < edge))::INT
        AS bucket_order,
    ['0-1 Mins', '1-5 Mins', '5-15 Mins', '15-30 Mins', '30+ Mins'][bucket_order] AS duration_bucket
FROM summary
"""

DURATION_PANEL = f"""
SELECT bucket_order, duration_bucket, count(*) AS session_count
FROM ({BUCKETED_SESSIONS}) GROUP BY ALL
"""

EVENT_PANELS = f"""
SELECT 'events' AS panel, unnest([1, 2, 3]) AS place,
    unnest(['views', 'carts', 'purchases']) AS label,
    unnest([views, carts, purchases])::DOUBLE AS figure
FROM ({COUNT_PANEL})
UNION ALL SELECT 'brands', * FROM ({BRAND_PANEL})
UNION ALL SELECT 'products', * FROM ({PRODUCT_PANEL})
"""

ALL_PANELS = f"""{EVENT_PANELS}
UNION ALL
SELECT 'sessions', unnest([1, 2, 3]),
    unnest(['avg_duration_minutes', 'total_sessions', 'conversion_rate']),
    unnest([avg_duration_minutes, total_sessions, conversion_rate])
FROM ({SESSION_PANEL})
UNION ALL SELECT 'durations', * FROM ({DURATION_PANEL})
"""


def event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all product views, cart additions and purchases."""
    return dashboard.event_kpis(ShopData(spark, data_dir).events())


EVENT_KPIS_SQL = f"WITH {sql.STORED_EVENTS} {COUNT_PANEL}"


def session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average session duration, session count and purchase conversion rate (percent)."""
    totals_df = sessions.session_totals(ShopData(spark, data_dir).events())
    return dashboard.session_kpis_from_totals(totals_df)


SESSION_KPIS_SQL = f"WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE} {SESSION_PANEL}"


def daily_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session KPIs by start date to show trends that all-time aggregates hide."""
    summary_df = sessions.session_summary(ShopData(spark, data_dir).events())
    return dashboard.daily_session_kpis(summary_df)


DAILY_SESSION_KPIS_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE}
SELECT session_start::DATE AS start_date, {SESSION_MEASURES} FROM summary GROUP BY start_date
"""


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 brands by units sold, with brand names capitalised."""
    return dashboard.top_brands(ShopData(spark, data_dir).events())


TOP_BRANDS_SQL = f"WITH {sql.STORED_EVENTS} {BRAND_PANEL}"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, labelled with brand and product ID."""
    return dashboard.top_products(ShopData(spark, data_dir).events())


TOP_PRODUCTS_SQL = f"WITH {sql.STORED_EVENTS} {PRODUCT_PANEL}"


def most_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 product IDs by view count."""
    return dashboard.most_viewed_products(ShopData(spark, data_dir).events())


MOST_VIEWED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY -count(*), product_id NULLS LAST)::INT AS place,
    product_id, count(*) AS view_count
FROM shop_events WHERE event_type = 'view' GROUP BY product_id
QUALIFY place <= 5
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per duration bucket. Only session start and end times are needed."""
    return dashboard.duration_histogram(
        sessions.session_bounds(ShopData(spark, data_dir).events())
    )


DURATION_HISTOGRAM_SQL = f"WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE} {DURATION_PANEL}"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard metrics from the event table and a newly written session summary."""
    events_df = ShopData(spark, data_dir).events()
    summary_sink = summary_table(spark, new_scratch_path(spark, "summary"))
    summary_sink.replace(sessions.session_summary(events_df))
    return dashboard.dashboard(events_df, summary_sink.read())


DASHBOARD_REFRESH_SQL = f"WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE} {ALL_PANELS}"


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from the CSV exports via the topic, event table and summary table."""
    return run_dashboard_pipeline(
        ShopData(spark, data_dir).csv_lines(),
        topic=FolderTopic(spark, new_scratch_path(spark, "topic")),
        events=EventTable(spark, new_scratch_path(spark, "events")),
        summary=summary_table(spark, new_scratch_path(spark, "summary")),
        checkpoint=new_scratch_path(spark, "progress"),
    )


CSV_TO_DASHBOARD_SQL = f"WITH {sql.EXPORTED_EVENTS}, {sql.SUMMARY_CTE} {ALL_PANELS}"


def dashboard_between_rebuilds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of four dashboard snapshots, numbered by ``refresh_no``.

    Snapshots are taken before the session summary exists, after it is built, after new events
    are ingested, and after the summary is rebuilt.
    """
    data = ShopData(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    event_table = warehouse.event_table()
    snapshots = []

    def capture_snapshot() -> None:
        metrics_df = refresh_dashboard(event_table, warehouse.summary())
        snapshots.append(
            materialize(metrics_df.selectExpr(f"{len(snapshots) + 1} refresh_no", "*"))
        )

    event_table.append(data.events())
    capture_snapshot()
    rebuild_summary(event_table.read(), warehouse.summary_table())
    capture_snapshot()
    ingest_events(
        data.message_stream(), event_table, create_temp_runner(spark)
    ).awaitTermination()
    capture_snapshot()
    rebuild_summary(event_table.read(), warehouse.summary_table())
    capture_snapshot()
    return reduce(DataFrame.union, snapshots)


DASHBOARD_BETWEEN_REBUILDS_SQL = f"""
WITH earlier AS ({DASHBOARD_REFRESH_SQL}),
later AS (WITH {sql.STORED_AND_STREAMED_EVENTS}, {sql.SUMMARY_CTE} {ALL_PANELS})
SELECT 1 AS refresh_no, * FROM earlier WHERE panel = 'events'
UNION ALL SELECT 1, 'error', 1, 'user_session_summary', NULL
UNION ALL SELECT 2, * FROM earlier
UNION ALL SELECT 3, * FROM earlier WHERE panel IN ('sessions', 'durations')
UNION ALL SELECT 3, * FROM later WHERE panel NOT IN ('sessions', 'durations')
UNION ALL SELECT 4, * FROM later
"""


def dashboard_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the database, then compute the session summary and dashboard there."""
    messages_df = ShopData(spark, data_dir).message_stream()
    with trial_tables(spark) as (db, event_sink, summary_sink):
        ingest_into_database(
            messages_df, db, create_temp_runner(spark), event_sink
        ).awaitTermination()
        rebuild_summary_in_database(db, event_sink, summary_sink)
        return refresh_from_database(db, event_sink, summary_sink)


DASHBOARD_FROM_DATABASE_SQL = (
    f"WITH {sql.STREAMED_EVENTS}, {sql.SUMMARY_CTE} {ALL_PANELS}"
)
