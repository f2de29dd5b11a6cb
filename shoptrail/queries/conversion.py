"""Conversion reports: funnels, cart abandonment and purchase attribution."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import conversion, sessions
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.dashboard import BUCKETED_SESSIONS
from shoptrail.sources.shop_data import ShopData


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that reach the view, cart and purchase stages in order."""
    return conversion.ordered_funnel(ShopData(spark, data_dir).events())


ORDERED_FUNNEL_SQL = f"""
WITH {sql.STORED_EVENTS},
journeys AS (
    SELECT min(event_time) FILTER (event_type = 'view') AS viewed_at,
        list(event_time) FILTER (event_type = 'cart') AS cart_times,
        list(event_time) FILTER (event_type = 'purchase') AS purchase_times
    FROM ev WHERE user_session IS NOT NULL GROUP BY user_session, user_id
),
with_cart AS (
    SELECT *, list_min(list_filter(cart_times, lambda t: t >= viewed_at)) AS carted_at FROM journeys
)
SELECT viewed_at::DATE AS funnel_date, count(*) AS viewed, count(carted_at) AS carted,
    count(*) FILTER (list_max(purchase_times) >= carted_at) AS purchased,
    100 * purchased / viewed AS completion_rate
FROM with_cart WHERE viewed_at IS NOT NULL GROUP BY funnel_date
"""


def conversion_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and cart abandonment rates by session duration bucket."""
    summary = sessions.session_summary(ShopData(spark, data_dir).events())
    return conversion.conversion_by_duration(summary)


CONVERSION_BY_DURATION_SQL = f"""
WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE}
SELECT duration_bucket, count(*) AS session_count,
    count(*) FILTER (has_cart_event) AS cart_sessions,
    count(*) FILTER (has_purchase_event) AS purchase_sessions,
    100 * avg(has_purchase_event::INT) AS conversion_rate,
    100 * avg((NOT has_purchase_event)::INT) FILTER (has_cart_event) AS abandonment_rate
FROM ({BUCKETED_SESSIONS}) GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products left in each session's cart."""
    return conversion.abandoned_carts(ShopData(spark, data_dir).events())


ABANDONED_CARTS_SQL = f"""
WITH {sql.STORED_EVENTS},
carts AS (
    SELECT user_session, user_id, product_id, count(*) AS cart_events,
        max(event_time) AS last_cart_time,
        first({sql.VALID_PRICE} ORDER BY event_time DESC, {sql.VALID_PRICE} DESC NULLS LAST)
            AS price
    FROM ev
    WHERE event_type = 'cart'
        AND COLUMNS(['user_session', 'user_id', 'product_id', 'event_time']) IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM carts c
WHERE NOT EXISTS (
    FROM ev
    WHERE event_type IN ('purchase', 'remove_from_cart') AND event_time >= c.last_cart_time
        AND user_session = c.user_session AND user_id = c.user_id AND product_id = c.product_id
)
"""


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's abandoned carts recovered within a week, as a baseline for reminders."""
    return conversion.cart_recovery(ShopData(spark, data_dir).events())


CART_RECOVERY_SQL = f"""
WITH carts AS ({ABANDONED_CARTS_SQL}),
waits AS (
    SELECT *, (
        SELECT min(epoch_us(event_time) - epoch_us(c.last_cart_time)) / 3.6e9
        FROM shop_events
        WHERE event_type = 'purchase' AND user_id = c.user_id AND product_id = c.product_id
            AND epoch_us(event_time) - epoch_us(c.last_cart_time) BETWEEN 0 AND 168 * 3.6e9
    ) AS hours
    FROM carts c
)
SELECT last_cart_time::DATE AS cart_date, count(*) AS abandoned, count(hours) AS recovered,
    coalesce(sum(price), 0) AS abandoned_value,
    coalesce(sum(price) FILTER (hours IS NOT NULL), 0) AS recovered_value,
    avg(hours) AS avg_hours_to_recovery
FROM waits GROUP BY cart_date
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the buyer's views of the product in the prior week, in any session."""
    return conversion.purchase_attribution(ShopData(spark, data_dir).events())


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.STORED_EVENTS},
purchases AS (
    SELECT user_id, product_id, event_time AS purchase_time, count(*) AS units
    FROM ev
    WHERE event_type = 'purchase' AND COLUMNS(['user_id', 'product_id', 'event_time']) IS NOT NULL
    GROUP BY ALL
)
SELECT p.*, count(v.event_time) AS prior_views, min(v.event_time) AS first_view_time,
    max(v.event_time) AS last_view_time,
    (epoch_us(purchase_time) - epoch_us(first_view_time)) / 6e7 AS minutes_to_purchase
FROM purchases p
LEFT JOIN (FROM ev WHERE event_type = 'view') v
    ON v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN purchase_time - INTERVAL 168 HOUR AND purchase_time
GROUP BY p.user_id, p.product_id, purchase_time, units
"""
