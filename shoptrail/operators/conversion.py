"""Conversion analysis: funnels, cart abandonment and recovery, and purchase attribution."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.buckets import DURATION_EDGES, duration_bucket
from shoptrail.functions.measures import (
    is_event_type,
    sum_or_zero,
    sum_columns,
    valid_price,
)
from shoptrail.functions.times import (
    HOUR,
    WEEK,
    duration_minutes,
    elapsed,
    shift_timestamp,
    utc_date,
)
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.ordering import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    sum_before,
)
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, PURCHASE, REMOVE_FROM_CART, SESSION_KEY, VIEW


def _event_time_if_type(event_type: str) -> Column:
    return F.when(is_event_type(event_type), F.col("event_time"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that view, then add to cart, then purchase, by date of first view.

    A session completes the funnel if it has a cart event between its first view and last purchase.
    The first and last cart events are almost always enough to determine this. Intermediate cart
    events are only looked up when the first is before that interval and the last is after it.
    """
    valid_events = drop_nulls(events, "user_session", "event_time")
    funnel_events = filter_event_type(valid_events, VIEW, CART, PURCHASE)
    sessions = funnel_events.groupBy(*SESSION_KEY).agg(
        F.min(_event_time_if_type(VIEW)).alias("first_view"),
        F.min(_event_time_if_type(CART)).alias("first_cart"),
        F.max(_event_time_if_type(CART)).alias("last_cart"),
        F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
    )
    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    first_cart = F.col("first_cart")
    last_cart = F.col("last_cart")

    def completes_funnel(cart_time: Column) -> Column:
        return cart_time.between(first_view, last_purchase)

    is_ambiguous = (first_cart < first_view) & (last_purchase < last_cart)
    ambiguous_key = F.when(
        is_ambiguous, F.struct(*SESSION_KEY, first_view, last_purchase)
    )
    partial_counts = materialize(
        drop_nulls(sessions, "first_view")
        .groupBy(
            utc_date(first_view).alias("funnel_date"), ambiguous_key.alias("doubt")
        )
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(last_cart >= first_view).alias("carted"),
            F.count_if(
                completes_funnel(first_cart) | completes_funnel(last_cart)
            ).alias("purchased"),
        )
    )

    carts = filter_event_type(funnel_events, CART).select(*SESSION_KEY, "event_time")
    ambiguous_sessions = drop_nulls(partial_counts, "doubt").select(
        "funnel_date", "doubt.*"
    )
    confirmed_sessions = (
        join_lookup(carts, ambiguous_sessions, SESSION_KEY, null_safe=True)
        .where(completes_funnel(F.col("event_time")))
        .dropDuplicates([*SESSION_KEY, "funnel_date"])
        .select("funnel_date", F.lit(1).alias("purchased"))
    )
    return (
        partial_counts.unionByName(confirmed_sessions, allowMissingColumns=True)
        .groupBy("funnel_date")
        .agg(*sum_columns("viewed", "carted", "purchased"))
        .withColumn("completion_rate", 100 * F.col("purchased") / F.col("viewed"))
    )


def conversion_by_duration(
    summary: DataFrame, edges: Sequence[int] = DURATION_EDGES
) -> DataFrame:
    """Compute session conversion and cart abandonment percentages per duration bucket."""
    has_cart = F.col("has_cart_event")
    has_purchase = F.col("has_purchase_event")
    bucket = duration_bucket(F.col("session_duration_minutes"), edges)
    abandoned_count = F.count_if(has_cart & ~has_purchase)
    return summary.groupBy(bucket.alias("duration_bucket")).agg(
        F.count("*").alias("session_count"),
        F.count_if(has_cart).alias("cart_sessions"),
        F.count_if(has_purchase).alias("purchase_sessions"),
        (100 * F.count_if(has_purchase) / F.count("*")).alias("conversion_rate"),
        F.try_divide(100 * abandoned_count, F.count_if(has_cart)).alias(
            "abandonment_rate"
        ),
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return each session's products not purchased or removed after their last add-to-cart."""
    keys = [*SESSION_KEY, "product_id"]
    valid_events = drop_nulls(
        filter_event_type(events, CART, PURCHASE, REMOVE_FROM_CART), *keys, "event_time"
    )
    cart = F.struct(
        F.col("event_time").alias("last_cart_time"), valid_price().alias("price")
    )
    carts = valid_events.groupBy(*keys).agg(
        F.count_if(is_event_type(CART)).alias("cart_events"),
        F.max(F.when(is_event_type(CART), cart)).alias("last_cart"),
        F.max(F.when(~is_event_type(CART), F.col("event_time"))).alias("settled_at"),
    )
    is_abandoned = F.isnull("settled_at") | (
        F.col("settled_at") < F.col("last_cart.last_cart_time")
    )
    return carts.where(is_abandoned).select(*keys, "cart_events", "last_cart.*")


def cart_recovery(events: DataFrame, recovery_window: timedelta = WEEK) -> DataFrame:
    """Compute abandoned and recovered cart metrics per UTC date.

    A cart is recovered if the user's next purchase of the product, in any session, falls within
    ``recovery_window``. Carts and purchases are unioned into one timeline to avoid a range join.
    """
    keys = ["user_id", "product_id"]
    carts = abandoned_carts(events).selectExpr(
        *keys, "last_cart_time AS instant", "user_session", "price"
    )
    purchases = (
        drop_nulls(filter_event_type(events, PURCHASE), *keys, "event_time")
        .selectExpr(*keys, "event_time AS instant", "event_time AS purchase_time")
        .distinct()
    )
    timeline_rows = materialize(carts.unionByName(purchases, allowMissingColumns=True))
    timeline = OrderedGroups.of(
        timeline_rows, keys, ["instant", "purchase_time", "user_session"]
    )
    is_recovered = F.col("next_purchase") <= shift_timestamp("instant", recovery_window)
    hours_to_recovery = F.when(is_recovered, elapsed("instant", "next_purchase", HOUR))
    return (
        timeline.scan(next_purchase=next_non_null("purchase_time"))
        .rows.where(F.isnull("purchase_time"))
        .groupBy(utc_date("instant").alias("cart_date"))
        .agg(
            F.count("*").alias("abandoned"),
            F.count_if(is_recovered).alias("recovered"),
            sum_or_zero("price").alias("abandoned_value"),
            sum_or_zero(F.when(is_recovered, F.col("price"))).alias("recovered_value"),
            F.avg(hours_to_recovery).alias("avg_hours_to_recovery"),
        )
    )


def purchase_attribution(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each purchase to the buyer's views of that product in the ``lookback`` window.

    A range join would pair every view with every purchase. Instead, the start and end of each
    lookback window are unioned with the views into one timeline per user and product. The view
    count is the difference between the running counts at the two boundaries.
    """
    keys = ["user_id", "product_id"]
    valid_events = drop_nulls(
        filter_event_type(events, VIEW, PURCHASE), *keys, "event_time"
    )
    purchased_keys = filter_event_type(valid_events, PURCHASE).select(*keys).distinct()
    counts_by_time = materialize(
        join_lookup(valid_events, purchased_keys, keys, "left_semi")
        .groupBy(*keys, "event_time")
        .agg(
            F.count_if(is_event_type(VIEW)).alias("views"),
            F.count_if(is_event_type(PURCHASE)).alias("units"),
        )
    )

    # Both bounds are inclusive: on timestamp ties, the start sorts before views and the end after.
    event_time = F.col("event_time")
    window_start = F.struct(
        shift_timestamp(event_time, -lookback).alias("instant"), F.lit(-1).alias("side")
    )
    window_end = F.struct(event_time.alias("instant"), F.lit(1).alias("side"))
    boundaries = counts_by_time.where(F.col("units") > 0).select(
        *keys,
        F.inline(F.array(window_start, window_end)),
        event_time.alias("purchase_time"),
        "units"
    )
    views = counts_by_time.where(F.col("views") > 0).select(
        *keys,
        event_time.alias("instant"),
        F.lit(0).alias("side"),
        event_time.alias("view_time"),
        "views"
    )
    timeline_rows = boundaries.unionByName(views, allowMissingColumns=True)
    timeline = OrderedGroups.of(timeline_rows, keys, ["instant", "side"]).scan(
        views_before=sum_before("views"),
        next_view=next_non_null("view_time"),
        previous_view=previous_non_null("view_time"),
    )

    prior_views = F.max("views_before") - F.min("views_before")
    return (
        drop_nulls(timeline.rows, "purchase_time")
        .groupBy(*keys, "purchase_time", "units")
        .agg(
            prior_views.alias("prior_views"),
            F.when(prior_views > 0, F.min("next_view")).alias("first_view_time"),
            F.when(prior_views > 0, F.max("previous_view")).alias("last_view_time"),
        )
        .withColumn(
            "minutes_to_purchase", duration_minutes("first_view_time", "purchase_time")
        )
    )
