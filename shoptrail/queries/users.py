"""User analytics reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import users
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop_data import ShopData

OBSERVATION_END = datetime(2025, 4, 28, tzinfo=UTC)

_FROM_DATED_USER_EVENTS = "FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL"


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, purchases, revenue and favourite brand."""
    return users.user_summary(ShopData(spark, data_dir).events())


USER_SUMMARY_SQL = f"""
WITH {sql.STORED_EVENTS}
SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT user_session) AS sessions,
    {sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES}, {sql.REVENUE},
    first(brand ORDER BY -brand_rows, brand) AS favourite_brand
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, brand) AS brand_rows FROM ev)
WHERE user_id IS NOT NULL GROUP BY ALL
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.weekly_retention(ShopData(spark, data_dir).events())


WEEKLY_RETENTION_SQL = f"""
WITH {sql.STORED_EVENTS},
weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week {_FROM_DATED_USER_EVENTS}),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_users,
    cohort_size, active_users / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY cohort_week, week, cohort_size
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active user counts per day over trailing 1-, 7- and 28-day windows."""
    return users.rolling_active_users(ShopData(spark, data_dir).events())


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.STORED_EVENTS}, active AS (SELECT DISTINCT user_id, event_time::DATE AS day {_FROM_DATED_USER_EVENTS})
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of users who purchase by days since first visit (Kaplan-Meier)."""
    return users.time_to_first_purchase(
        ShopData(spark, data_dir).events(), OBSERVATION_END
    )


TIME_TO_FIRST_PURCHASE_SQL = f"""
WITH {sql.STORED_EVENTS},
waits AS (
    SELECT min(event_time) FILTER (event_type = 'purchase') AS bought,
        (epoch_us(coalesce(bought, '{OBSERVATION_END:%F}')) - epoch_us(min(event_time)))
            // 86400000000 AS days
    {_FROM_DATED_USER_EVENTS} AND event_time < '{OBSERVATION_END:%F}' GROUP BY user_id
),
lengths AS (
    SELECT days::INT AS wait_days, (SELECT count(*) FROM waits WHERE days >= w.days) AS at_risk,
        count(bought) AS converted, count(*) - count(bought) AS censored
    FROM waits w GROUP BY days
)
SELECT *, 1 - product(1 - converted / at_risk) OVER (ORDER BY wait_days) AS bought_share
FROM lengths
"""


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) quintile scores."""
    return users.buyer_rfm_scores(ShopData(spark, data_dir).events())


BUYER_RFM_SCORES_SQL = f"""
WITH {sql.STORED_EVENTS},
buyers AS (
    SELECT user_id, max(event_time) AS last_purchase, count(*) AS purchases,
        coalesce(sum(round(100 * {sql.VALID_PRICE})::BIGINT), 0)::BIGINT AS spend_cents
    {_FROM_DATED_USER_EVENTS} AND event_type = 'purchase' GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
"""


def link_users_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who share sessions, e.g. on a household or shop device."""
    return users.link_users_by_session(ShopData(spark, data_dir).events())


LINK_USERS_BY_SESSION_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_session NOT IN ('', '"NaN"')
),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM members a JOIN members b ON a.user_session = b.user_session AND a.user_id <> b.user_id
),
reachable AS (
    SELECT user_id, user_id AS one FROM shop_events WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, other FROM reachable JOIN links USING (one)
)
SELECT user_id, min(one) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
"""
