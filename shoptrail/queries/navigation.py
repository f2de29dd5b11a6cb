"""Reports on how shoppers navigate between products."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import navigation
from shoptrail.sources.shop_data import ShopData

_HAS_NAVIGATION_KEYS = (
    "COLUMNS(['user_session', 'product_id', 'event_time']) IS NOT NULL"
)


def products_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 products most often viewed immediately after each product."""
    return navigation.products_viewed_next(ShopData(spark, data_dir).events())


PRODUCTS_VIEWED_NEXT_SQL = f"""
WITH neighbours AS (
    SELECT product_id, lead(product_id) OVER (
        PARTITION BY user_session, user_id ORDER BY event_time, product_id
    ) AS next_product_id
    FROM shop_events WHERE event_type = 'view' AND {_HAS_NAVIGATION_KEYS}
)
SELECT product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY -count(*), next_product_id)::INT AS place,
    next_product_id, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
FROM neighbours WHERE product_id <> next_product_id GROUP BY product_id, next_product_id
QUALIFY place <= 5
"""


def entry_and_exit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session entries, converted entries, exits and bounce rate per product page."""
    return navigation.entry_and_exit_products(ShopData(spark, data_dir).events())


ENTRY_AND_EXIT_PRODUCTS_SQL = f"""
WITH sessions AS (
    SELECT list(product_id ORDER BY event_time, product_id) FILTER (event_type = 'view') AS pages,
        bool_and(event_type = 'view') AND count(DISTINCT product_id) = 1 AS bounced,
        bool_or(event_type = 'purchase') AS bought
    FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase') AND {_HAS_NAVIGATION_KEYS}
    GROUP BY user_session, user_id
),
ends AS (
    SELECT *, unnest([pages[1], pages[-1]]) AS product_id, unnest([true, false]) AS is_entry
    FROM sessions WHERE len(pages) > 0
)
SELECT product_id, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (is_entry AND bounced) AS bounces,
    count(*) FILTER (is_entry AND bought) AS converted_entries,
    count(*) FILTER (NOT is_entry) AS exits, 100 * bounces / nullif(entries, 0) AS bounce_rate
FROM ends GROUP BY product_id
"""


def purchase_chance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of any purchase within 1 and 10 steps of viewing each product."""
    return navigation.purchase_chance_by_product(ShopData(spark, data_dir).events())


PURCHASE_CHANCE_BY_PRODUCT_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT product_id, lead(event_type) OVER journey AS next_type,
        lead(product_id) OVER journey AS next_product
    FROM shop_events WHERE event_type IN ('view', 'purchase') AND {_HAS_NAVIGATION_KEYS}
    WINDOW journey AS (
        PARTITION BY user_session, user_id ORDER BY event_time, event_type DESC, product_id
    )
    QUALIFY event_type = 'view'
),
chances AS (
    SELECT DISTINCT 0 AS horizon, product_id, 0::DOUBLE AS chance FROM steps
    UNION ALL
    SELECT horizon + 1, s.product_id,
        avg(CASE next_type WHEN 'purchase' THEN 1 WHEN 'view' THEN chance ELSE 0 END)
    FROM steps s JOIN chances c ON c.product_id = if(next_type = 'view', next_product, s.product_id)
    WHERE horizon < 10 GROUP BY horizon, s.product_id
)
SELECT product_id, count(*) AS views,
    count(*) FILTER (next_type = 'purchase') / count(*) AS next_step_chance,
    any_value(chance) AS ten_step_chance
FROM steps JOIN chances USING (product_id) WHERE horizon = 10 GROUP BY product_id
"""


def rank_products_by_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the navigation graph."""
    return navigation.rank_products_by_navigation(ShopData(spark, data_dir).events())


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, without using the category hierarchy."""
    return navigation.product_communities(ShopData(spark, data_dir).events())
