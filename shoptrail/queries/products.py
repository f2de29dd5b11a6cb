"""Reports on brands, categories and products."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, prices, products
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop_data import ShopData

_BUYERS = "count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers"


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel and revenue metrics per brand, after trimming and lowercasing brand names."""
    return products.brand_performance(ShopData(spark, data_dir).events())


BRAND_PERFORMANCE_SQL = f"""
WITH brands AS (
    SELECT lower(trim(brand, ' ')) AS brand_key,
        {sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES}, {_BUYERS}, {sql.REVENUE}
    FROM shop_events GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
    purchases / nullif(views, 0) AS purchases_per_view
FROM brands
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, purchases, buyers and revenue to every node of the category hierarchy."""
    return products.category_rollup(ShopData(spark, data_dir).events())


CATEGORY_ROLLUP_SQL = f"""
WITH split_codes AS (
    SELECT *, list_filter(string_split(category_code, '.'), lambda piece: piece <> '') AS pieces
    FROM shop_events
),
memberships AS (SELECT *, unnest(range(len(pieces) + 1))::INT AS depth FROM split_codes)
SELECT array_to_string(pieces[1:depth], '.') AS category_path, depth,
    {sql.VIEWS}, {sql.PURCHASES}, {_BUYERS}, {sql.REVENUE}
FROM memberships GROUP BY ALL
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 products by units sold in each category."""
    return products.top_products_per_category(ShopData(spark, data_dir).events())


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_code,
    row_number() OVER (PARTITION BY category_code ORDER BY -count(*), product_id)::INT AS place,
    product_id, count(*) AS purchase_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category_code) AS category_share
FROM shop_events WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY category_code, product_id
QUALIFY place <= 3
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product from its event prices."""
    return prices.price_history(ShopData(spark, data_dir).events())


PRICE_HISTORY_SQL = f"""
WITH {sql.STORED_EVENTS},
instants AS (
    SELECT product_id, event_time AS valid_from, min(price) AS price
    FROM ev WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND {sql.VALID_PRICE} > 0
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous_price
    FROM instants QUALIFY price IS DISTINCT FROM previous_price
)
SELECT product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price, previous_price
FROM changes
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices at least 10x above or below a product's modal price, and their revenue impact."""
    return prices.price_outliers(ShopData(spark, data_dir).events())


PRICE_OUTLIERS_SQL = f"""
WITH counted AS (
    SELECT product_id, price, count(*) AS event_count, {sql.PURCHASES}
    FROM shop_events WHERE product_id IS NOT NULL AND {sql.VALID_PRICE} IS NOT NULL GROUP BY ALL
)
SELECT *, first(price) OVER (PARTITION BY product_id ORDER BY -event_count, price) AS usual_price,
    purchases * (price - usual_price) AS excess_revenue
FROM counted
QUALIFY greatest(price, usual_price) >= 10 * least(price, usual_price)
"""


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and purchases in the week before and the week after each price change."""
    return prices.price_change_effect(ShopData(spark, data_dir).events())


PRICE_CHANGE_EFFECT_SQL = f"""
WITH {sql.STORED_EVENTS},
changes AS (
    SELECT product_id, valid_from AS change_time, previous_price AS old_price, price AS new_price,
        valid_from - INTERVAL 168 HOUR AS opens, valid_from + INTERVAL 168 HOUR AS closes
    FROM ({PRICE_HISTORY_SQL}) WHERE previous_price IS NOT NULL
),
dates AS (
    SELECT min(event_time) AS earliest, max(event_time) AS latest
    FROM ev WHERE event_time IS NOT NULL GROUP BY event_time::DATE
    QUALIFY count(*) >= 0.1 * avg(count(*)) OVER ()
)
SELECT product_id, change_time, old_price, new_price,
    count(*) FILTER (event_type = 'view' AND event_time < change_time) AS views_before,
    count(*) FILTER (event_type = 'view' AND event_time >= change_time) AS views_after,
    count(*) FILTER (event_type = 'purchase' AND event_time < change_time) AS purchases_before,
    count(*) FILTER (event_type = 'purchase' AND event_time >= change_time) AS purchases_after,
    greatest(old_price, new_price) >= 10 * least(old_price, new_price) AS is_outlier,
    opens < (SELECT min(earliest) FROM dates) OR closes > (SELECT max(latest) FROM dates)
        AS is_partial
FROM changes JOIN ev USING (product_id) WHERE opens <= event_time AND event_time < closes
GROUP BY product_id, change_time, old_price, new_price, opens, closes
"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 10 products by week-over-week increase in distinct viewers."""
    return products.trending_products(ShopData(spark, data_dir).events())


TRENDING_PRODUCTS_SQL = f"""
WITH {sql.STORED_EVENTS},
weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, product_id,
        count(DISTINCT user_id) AS viewers
    FROM ev
    WHERE event_type = 'view' AND COLUMNS(['user_id', 'product_id', 'event_time']) IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT w.*, coalesce(p.viewers, 0) AS previous_viewers, w.viewers - previous_viewers AS gain
    FROM weekly w
    LEFT JOIN weekly p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY -gain, product_id)::INT AS place,
    * EXCLUDE (week_start)
FROM gains WHERE gain > 0
QUALIFY place <= 10
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift."""
    return baskets.bought_together(ShopData(spark, data_dir).events())


BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT user_session, user_id, product_id, count(*) OVER (PARTITION BY product_id) AS support
    FROM shop_events
    WHERE event_type = 'purchase' AND COLUMNS(['user_session', 'user_id', 'product_id']) IS NOT NULL
    GROUP BY user_session, user_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    baskets / a.support AS confidence_ab, baskets / b.support AS confidence_ba,
    baskets * (SELECT count(DISTINCT (user_session, user_id)) FROM items)
        / (a.support * b.support) AS lift
FROM items a JOIN items b USING (user_session, user_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING baskets >= 2
"""
