"""Time-series traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import traffic
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop_data import ShopData


def daily_shop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, buyer counts, revenue and cumulative revenue."""
    return traffic.daily_shop_report(ShopData(spark, data_dir).events())


DAILY_SHOP_REPORT_SQL = f"""
WITH {sql.STORED_EVENTS},
days AS (
    SELECT event_time::DATE AS event_date, {sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES},
        count(DISTINCT user_session) AS sessions, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, {sql.REVENUE}
    FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (ORDER BY event_date) AS revenue_to_date FROM days
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per hour, for capacity planning."""
    return traffic.peak_concurrent_sessions(ShopData(spark, data_dir).events())


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE},
starts AS (SELECT session_start AS instant, count(*) AS started FROM summary GROUP BY ALL),
loads AS (
    SELECT instant, started, count(*) AS open_sessions
    FROM starts JOIN summary ON instant BETWEEN session_start AND session_end GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS sessions_started,
    max(open_sessions) AS peak_open, first(instant ORDER BY -open_sessions, instant) AS peak_time
FROM loads GROUP BY ALL
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour as normal, spike or drop against the same hour in the previous 7 days."""
    return traffic.traffic_anomalies(ShopData(spark, data_dir).events())


TRAFFIC_ANOMALIES_SQL = f"""
WITH {sql.STORED_EVENTS},
counts AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS n FROM ev GROUP BY ALL),
hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT event_time::DATE AS day FROM ev WHERE event_time IS NOT NULL)
),
lookbacks AS (SELECT hour_start, unnest(range(8)) AS days_ago FROM hours),
compared AS (
    SELECT hour_start, max(coalesce(n, 0)) FILTER (days_ago = 0) AS event_count,
        quantile_disc(coalesce(n, 0), 0.5) FILTER (days_ago > 0) AS usual_count
    FROM lookbacks LEFT JOIN counts ON hour = hour_start - to_hours(24 * days_ago) GROUP BY ALL
)
SELECT *, CASE
    WHEN usual_count = 0 THEN 'unknown'
    WHEN event_count > 3 * usual_count THEN 'spike'
    WHEN 3 * event_count < usual_count THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM compared
"""
