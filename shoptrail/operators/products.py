"""Brands, categories and products: sales, trends and the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    buyer,
    funnel_counts,
    revenue,
    sum_columns,
    valid_price,
)
from shoptrail.functions.text import category_paths, trim_text
from shoptrail.functions.times import utc_week
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.plans.ranking import most_frequent, top_per_group, top_shares
from shoptrail.schema import PURCHASE, VIEW


def brand_performance(events: DataFrame) -> DataFrame:
    """Aggregate traffic, buyers and revenue per brand, after trimming and lowercasing names."""
    brand_metrics = add_optimizer_barrier(
        events.groupBy("brand", buyer().alias("buyer"))
        .agg(*funnel_counts(), revenue())
        .groupBy(F.lower(trim_text("brand")).alias("brand_key"))
        .agg(
            *sum_columns("views", "carts", "purchases"),
            F.count_distinct("buyer").alias("buyers"),
            *sum_columns("revenue"),
        )
    )
    return brand_metrics.withColumns(
        {
            "revenue_share": F.try_divide(
                "revenue", brand_metrics.agg(F.sum("revenue")).scalar()
            ),
            "purchases_per_view": F.try_divide("purchases", "views"),
        }
    )


def category_rollup(events: DataFrame) -> DataFrame:
    """Roll up views, purchases, buyers and revenue to every category level, including the root."""
    return (
        events.groupBy("category_code", buyer().alias("buyer"))
        .agg(*funnel_counts(), revenue())
        .select(
            "*",
            F.posexplode(category_paths("category_code")).alias(
                "depth", "category_path"
            ),
        )
        .groupBy("category_path", "depth")
        .agg(
            *sum_columns("views", "purchases"),
            F.count_distinct("buyer").alias("buyers"),
            *sum_columns("revenue"),
        )
    )


def top_products_per_category(events: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` best sellers in each category code, with their share of its purchases."""
    sales = (
        drop_nulls(filter_event_type(events, PURCHASE), "product_id")
        .groupBy("category_code", "product_id")
        .agg(F.count("*").alias("purchase_count"))
    )
    top_products = top_shares(sales, "category_code", "product_id", "purchase_count", n)
    return top_products.withColumnRenamed("share", "category_share")


def trending_products(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` products by week-over-week gain in distinct viewers."""
    weekly_viewers = (
        drop_nulls(
            filter_event_type(events, VIEW), "product_id", "user_id", "event_time"
        )
        .groupBy(utc_week("event_time").alias("week_start"), "product_id")
        .agg(F.count_distinct("user_id").alias("viewers"))
    )
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("week_start"))
    previous_viewers = F.zeroifnull(
        F.max("viewers").over(product_window.rangeBetween(-7, -7))
    )
    gains = (
        weekly_viewers.withColumn("previous_viewers", previous_viewers)
        .withColumn("gain", F.col("viewers") - F.col("previous_viewers"))
        .where(F.col("gain") > 0)
    )
    top_products = top_per_group(
        gains, ["week_start"], n, [F.desc("gain"), F.asc("product_id")]
    )
    return top_products.select("week_start", "place", *gains.drop("week_start").columns)


def product_catalog(events: DataFrame) -> DataFrame:
    """Return each product's latest category, brand and price, with first and last seen times."""
    # Aggregating strings forces a sort aggregate, so reduce its input with a hash aggregate first.
    variants = (
        drop_nulls(events, "product_id", "event_time")
        .groupBy("product_id", "category_code", "brand", valid_price().alias("price"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    return merge_catalog_entries(variants)


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge catalog entries into one per product. The merge is commutative and associative.

    Keeps the latest entry, breaking ties by highest price, then by brand and category ascending.
    """
    precedence = F.struct(
        -F.unix_micros("last_seen"),
        F.isnull("price"),
        -F.col("price"),
        "brand",
        "category_code",
    )
    products = entries.groupBy("product_id").agg(
        F.min_by(F.struct("category_code", "brand", "price"), precedence).alias(
            "latest"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return products.select("product_id", "latest.*", "first_seen", "last_seen")


def most_frequent_attributes(events: DataFrame) -> DataFrame:
    """Return each product's most frequent category code and brand, computed independently."""
    product_events = drop_nulls(events, "product_id")
    categories = most_frequent(product_events, "product_id", "category_code")
    return categories.join(
        most_frequent(product_events, "product_id", "brand"), "product_id"
    )
