"""Order and repeat purchase metrics. Windows run over per-user daily aggregates, not raw events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import price_cents, revenue, sum_or_zero, sum_columns
from shoptrail.functions.times import utc_date, utc_week
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.scratch import materialize
from shoptrail.schema import MISSING_SESSION_IDS, PURCHASE


def daily_orders(events: DataFrame) -> DataFrame:
    """Compute order counts, average order value and repeat revenue share per UTC date.

    An order is one user's purchases in one session on one date; purchases with a null or
    placeholder session id form one order per user and date. A buyer is new on the date of their
    first purchase. Purchases with a null user or timestamp are excluded from all metrics.
    """
    session_id = F.when(
        ~F.col("user_session").isin(*MISSING_SESSION_IDS), F.col("user_session")
    )
    daily_user_totals = (
        _get_dated_purchases(events)
        .groupBy("user_id", "event_date", session_id)
        .agg(F.count("*").alias("units"), revenue())
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("orders"), *sum_columns("units", "revenue"))
    )
    first_date = F.min("event_date").over(Window.partitionBy("user_id"))
    is_new_buyer = F.col("event_date") == F.col("first_date")
    repeat_revenue = sum_or_zero(F.when(~is_new_buyer, F.col("revenue")))
    return (
        daily_user_totals.withColumn("first_date", first_date)
        .groupBy("event_date")
        .agg(
            *sum_columns("orders", "units", "revenue"),
            (F.sum("revenue") / F.sum("orders")).alias("avg_order_value"),
            F.count_if(is_new_buyer).alias("new_buyers"),
            F.count_if(~is_new_buyer).alias("repeat_buyers"),
            F.try_divide(repeat_revenue, F.sum("revenue")).alias(
                "repeat_revenue_share"
            ),
        )
    )


def repeat_purchases_by_category(events: DataFrame) -> DataFrame:
    """Compute repeat buyer counts, repurchase intervals and brand loyalty per category code.

    A repurchase is a UTC date on which a user buys in a category they bought in on an earlier date.
    It counts as same-brand if its first purchase matches the brand of the user's previous purchase
    in that category. Timestamp ties are broken by brand name.
    """
    purchase = F.struct("event_time", "brand")
    window = Window.partitionBy("user_id", "category_code").orderBy("event_date")
    purchase_days = (
        _get_dated_purchases(events)
        .groupBy("user_id", "category_code", "event_date")
        .agg(F.min(purchase).alias("first"), F.max(purchase).alias("last"))
        .select(
            "category_code",
            F.row_number().over(window).alias("day_no"),
            F.datediff("event_date", F.lag("event_date").over(window)).alias(
                "days_between"
            ),
            (F.col("first.brand") == F.lag("last.brand").over(window)).alias(
                "keeps_brand"
            ),
        )
    )
    return purchase_days.groupBy("category_code").agg(
        F.count_if(F.col("day_no") == 1).alias("buyers"),
        F.count_if(F.col("day_no") == 2).alias("repeat_buyers"),
        F.count("days_between").alias("repurchases"),
        F.avg("days_between").alias("avg_days_between"),
        F.avg(F.col("keeps_brand").cast("int")).alias("same_brand_share"),
    )


def revenue_change_breakdown(events: DataFrame) -> DataFrame:
    """Decompose each category's week-over-week revenue change, in cents.

    Products sold in only one of the two weeks count as ``gained`` or ``lost``. For the others,
    ``volume`` is the change at the previous week's average price, rounded down, and ``price`` is
    the remainder.
    """
    purchases = drop_nulls(filter_event_type(events, PURCHASE), "event_time")
    product_keys = ["category_code", "product_id"]
    weekly_sales = materialize(
        drop_nulls(purchases.withColumn("cents", price_cents()), "cents")
        .groupBy(*product_keys, utc_week("event_time").alias("week"))
        .agg(*sum_columns("cents"), F.count("*").alias("units"))
    )
    report_weeks = F.posexplode(F.array("week", F.date_add("week", 7))).alias(
        "weeks_ago", "week_start"
    )
    week_over_week = (
        weekly_sales.select("*", report_weeks)
        .groupBy("week_start", *product_keys)
        .agg(
            *(
                sum_or_zero(F.when(F.col("weeks_ago") == offset, F.col(metric))).alias(
                    f"{metric}_{period}"
                )
                for metric in ("cents", "units")
                for offset, period in enumerate(("now", "before"))
            )
        )
    )
    current_revenue = F.col("cents_now")
    previous_revenue = F.col("cents_before")
    is_gained = F.col("units_before") == 0
    is_lost = F.col("units_now") == 0
    scaled_revenue = F.expr(
        "cast(cents_before AS decimal(19, 0)) * units_now div nullif(units_before, 0)"
    )
    revenue_at_previous_price = F.when(~is_lost, scaled_revenue)
    breakdown = week_over_week.groupBy("week_start", "category_code").agg(
        F.sum(current_revenue).alias("revenue_cents"),
        F.sum(previous_revenue).alias("previous_cents"),
        sum_or_zero(revenue_at_previous_price - previous_revenue).alias("volume_cents"),
        sum_or_zero(current_revenue - revenue_at_previous_price).alias("price_cents"),
        sum_or_zero(F.when(is_gained, current_revenue)).alias("gained_cents"),
        sum_or_zero(F.when(is_lost, previous_revenue)).alias("lost_cents"),
    )
    weeks_with_sales = weekly_sales.selectExpr("week AS week_start").distinct()
    return join_lookup(breakdown, weeks_with_sales, ["week_start"], "left_semi")


def _get_dated_purchases(events: DataFrame) -> DataFrame:
    purchases = drop_nulls(filter_event_type(events, PURCHASE), "user_id", "event_time")
    return purchases.withColumn("event_date", utc_date("event_time"))
