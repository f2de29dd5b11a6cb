"""Reports on orders and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import orders
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop_data import ShopData

_WITH_PURCHASES = f"""
WITH {sql.STORED_EVENTS},
purchases AS (
    SELECT *, event_time::DATE AS event_date
    FROM ev WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
)
"""


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order count, average order value, and new and repeat buyer counts."""
    return orders.daily_orders(ShopData(spark, data_dir).events())


DAILY_ORDERS_SQL = f"""
{_WITH_PURCHASES},
marked AS (
    SELECT *, event_date = min(event_date) OVER (PARTITION BY user_id) AS is_new FROM purchases
)
SELECT event_date, count(DISTINCT (user_id, nullif(nullif(user_session, ''), '"NaN"'))) AS orders,
    count(*) AS units, {sql.REVENUE}, revenue / orders AS avg_order_value,
    count(DISTINCT user_id) FILTER (is_new) AS new_buyers,
    count(DISTINCT user_id) FILTER (NOT is_new) AS repeat_buyers,
    coalesce(sum({sql.VALID_PRICE}) FILTER (NOT is_new), 0) / nullif(revenue, 0)
        AS repeat_revenue_share
FROM marked GROUP BY event_date
"""


def repeat_purchases_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase count, average repurchase interval and brand loyalty per category."""
    return orders.repeat_purchases_by_category(ShopData(spark, data_dir).events())


REPEAT_PURCHASES_BY_CATEGORY_SQL = f"""
{_WITH_PURCHASES},
steps AS (
    SELECT category_code, user_id, event_date - lag(event_date) OVER history AS days_between,
        brand = lag(brand) OVER history AS keeps_brand
    FROM purchases
    WINDOW history AS (PARTITION BY user_id, category_code ORDER BY event_time, brand)
)
SELECT category_code, count(DISTINCT user_id) AS buyers,
    count(DISTINCT user_id) FILTER (days_between > 0) AS repeat_buyers,
    count(*) FILTER (days_between > 0) AS repurchases,
    avg(days_between) FILTER (days_between > 0) AS avg_days_between,
    avg(keeps_brand::INT) FILTER (days_between > 0) AS same_brand_share
FROM steps GROUP BY category_code
"""


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly revenue change per category by volume, price and products gained or lost."""
    return orders.revenue_change_breakdown(ShopData(spark, data_dir).events())


REVENUE_CHANGE_BREAKDOWN_SQL = f"""
WITH {sql.STORED_EVENTS},
sales AS (
    SELECT date_trunc('week', event_time)::DATE AS week, category_code AS code, product_id,
        sum(round(100 * price)::BIGINT) AS cents, count(*) AS units
    FROM ev WHERE event_type = 'purchase' AND event_time IS NOT NULL AND {sql.VALID_PRICE} > 0
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(n.week, o.week + 7) AS week_start, coalesce(n.code, o.code) AS category_code,
        n.cents AS cents, o.cents AS old_cents, o.cents * n.units // o.units AS at_old_price
    FROM sales n FULL JOIN sales o ON n.week = o.week + 7 AND n.code = o.code
        AND n.product_id IS NOT DISTINCT FROM o.product_id
),
sums AS (
    SELECT week_start, category_code, sum(cents) AS revenue_cents, sum(old_cents) AS previous_cents,
        sum(at_old_price - old_cents) AS volume_cents, sum(cents - at_old_price) AS price_cents,
        sum(cents) FILTER (old_cents IS NULL) AS gained_cents,
        sum(old_cents) FILTER (cents IS NULL) AS lost_cents
    FROM compared WHERE week_start IN (SELECT week FROM sales) GROUP BY ALL
)
SELECT week_start, category_code, coalesce(COLUMNS('.*_cents'), 0)::BIGINT FROM sums
"""
