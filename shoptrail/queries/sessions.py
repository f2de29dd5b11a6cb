"""Queries for the session summary, session ordering and event sequences."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.summary import merge_summary, rebuild_summary
from shoptrail.operators import paths, sessions, visits
from shoptrail.operators.cleaning import events_from_messages
from shoptrail.plans.joins import join_null_safe
from shoptrail.plans.scratch import materialize, new_scratch_path
from shoptrail.queries import shared_sql as sql
from shoptrail.schema import SESSION_KEY, SUMMARY_TABLE
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import summary_table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration, event count, and cart and purchase flags."""
    return sessions.session_summary(ShopData(spark, data_dir).events())


SESSION_SUMMARY_SQL = (
    f"WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE} SELECT * FROM summary"
)


def rebuild_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary table from the stored events and return its contents."""
    summary_sink = summary_table(spark, new_scratch_path(spark, SUMMARY_TABLE))
    rebuild_summary(ShopData(spark, data_dir).events(), summary_sink)
    return summary_sink.read()


REBUILD_SESSION_SUMMARY_SQL = SESSION_SUMMARY_SQL


def merge_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic events into the summary table and return each row with its merge action."""
    data = ShopData(spark, data_dir)
    summary_sink = summary_table(spark, new_scratch_path(spark, SUMMARY_TABLE))
    rebuild_summary(data.events(), summary_sink)
    changes_df = merge_summary(
        events_from_messages(data.messages()), summary_sink, "event_messages"
    )
    actions_df = changes_df.select(*SESSION_KEY, "merge_action")
    merged_df = join_null_safe(summary_sink.read(), actions_df, SESSION_KEY, "left")
    return merged_df.fillna({"merge_action": "unchanged"})


MERGE_SESSION_SUMMARY_SQL = f"""
WITH {sql.STORED_AND_STREAMED_EVENTS}, {sql.SUMMARY_CTE}
SELECT *, CASE
    WHEN NOT EXISTS (
        FROM stored WHERE user_session = s.user_session AND user_id IS NOT DISTINCT FROM s.user_id
    ) THEN 'inserted'
    WHEN EXISTS (FROM streamed WHERE user_session = s.user_session) THEN 'updated'
    ELSE 'unchanged'
END AS merge_action
FROM summary s
"""


def sessions_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full session summary with row numbers for pagination, newest session first."""
    return sessions.sessions_by_recency(materialize(session_summary(spark, data_dir)))


SESSIONS_BY_RECENCY_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE}
SELECT row_number() OVER (
    ORDER BY session_start DESC NULLS FIRST, user_session, user_id NULLS LAST
) AS place, *
FROM summary
"""


def latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 most recent session summary rows for spot-checking a rebuild."""
    return sessions.latest_sessions_from_events(ShopData(spark, data_dir).events())


LATEST_SESSIONS_SQL = f"""
SELECT * REPLACE (place::INT AS place) FROM ({SESSIONS_BY_RECENCY_SQL}) WHERE place <= 5
"""


def event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its sequence number within the session."""
    return sessions.event_order(ShopData(spark, data_dir).events())


EVENT_ORDER_SQL = f"""
WITH {sql.STORED_EVENTS}
SELECT user_session, user_id, event_time, event_type, row_number() OVER in_session AS event_order
FROM ev
WINDOW in_session AS (
    PARTITION BY user_session
    ORDER BY event_time NULLS LAST, user_id NULLS LAST, event_type NULLS LAST
)
"""


def split_sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps over 30 minutes to exclude idle time."""
    return visits.split_sessions_by_inactivity(ShopData(spark, data_dir).events())


SPLIT_SESSIONS_BY_INACTIVITY_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.visits("user_session, user_id", "user_session IS NOT NULL")}
SELECT * EXCLUDE (purchases), purchases > 0 AS has_purchase FROM visits
"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 event type sequences by session count."""
    return paths.top_session_paths(ShopData(spark, data_dir).events())


TOP_SESSION_PATHS_SQL = """
WITH actions AS (
    SELECT *, list_position(['view', 'cart', 'remove_from_cart', 'purchase'], event_type) AS rank
    FROM shop_events
    WHERE user_session IS NOT NULL AND event_time IS NOT NULL AND rank IS NOT NULL
),
steps AS (
    SELECT * FROM actions
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_session, user_id ORDER BY event_time, rank)
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, rank) AS path
    FROM steps GROUP BY user_session, user_id
)
SELECT row_number() OVER (ORDER BY -count(*), path)::INT AS place, path,
    count(*) AS session_count, count(*) / sum(count(*)) OVER () AS share
FROM paths GROUP BY path
QUALIFY place <= 20
"""
