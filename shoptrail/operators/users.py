"""User analytics: profiles, retention, active users, RFM scores and identity resolution."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    funnel_counts,
    is_event_type,
    price_cents,
    revenue,
    sum_or_zero,
    sum_columns,
)
from shoptrail.functions.times import DAY, elapsed, utc_date, utc_week
from shoptrail.graphs.components import connected_components
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.ordering import OrderedGroups, sum_before
from shoptrail.plans.ranking import most_frequent
from shoptrail.plans.scratch import materialize
from shoptrail.schema import MISSING_SESSION_IDS, PURCHASE

ACTIVITY_PERIODS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def user_summary(events: DataFrame) -> DataFrame:
    """Build one profile row per user with activity, purchases, revenue and most frequent brand.

    Days, sessions and brands are aggregated separately, each reading only the columns it needs.
    Two distinct counts in one aggregation would shuffle every row three times.
    """
    user_events = drop_nulls(events, "user_id")
    daily_activity = user_events.groupBy(
        "user_id", utc_date("event_time").alias("day")
    ).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        *funnel_counts(),
        revenue(),
    )
    metrics = ("views", "carts", "purchases", "revenue")
    activity = daily_activity.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("day").alias("active_days"),
        *sum_columns(*metrics),
    )
    sessions = user_events.groupBy("user_id").agg(
        F.count_distinct("user_session").alias("sessions")
    )
    return (
        activity.join(sessions, "user_id")
        .join(most_frequent(user_events, "user_id", "brand"), "user_id")
        .select(
            "user_id",
            "first_seen",
            "last_seen",
            "active_days",
            "sessions",
            *metrics,
            "brand",
        )
        .withColumnRenamed("brand", "favourite_brand")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users and retention by week for each weekly cohort of new users."""
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        drop_nulls(events, "user_id", "event_time")
        .select("user_id", utc_week("event_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users for each date with activity.

    Each active day starts an interval that ends at the user's next active day, so a user counts
    at most once per date. Intervals are aggregated first, and only the counts are exploded by date.
    """
    max_days = max(ACTIVITY_PERIODS.values())
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    interval_counts = (
        drop_nulls(events, "user_id", "event_time")
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .withColumn(
            "days", F.least(F.datediff(next_active_day, "day"), F.lit(max_days))
        )
        .groupBy("day", "days")
        .agg(F.count("*").alias("users"))
    )
    active_user_aggs = [
        sum_or_zero(F.when(F.col("days_ago") < days, F.col("users"))).alias(name)
        for name, days in ACTIVITY_PERIODS.items()
    ]
    return (
        interval_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("day", "days_ago").alias("event_date"))
        .agg(*active_user_aggs)
        .where(F.col("users_1d") > 0)
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def time_to_first_purchase(events: DataFrame, observed_until: datetime) -> DataFrame:
    """Estimate the cumulative share of converted users by whole days elapsed (Kaplan-Meier).

    Durations start at each user's first event. Users without a purchase are ``censored`` at
    ``observed_until``, so new users count only for the days they were observed.
    """
    event_time = F.col("event_time")
    first_purchase = F.min(F.when(is_event_type(PURCHASE), event_time))
    duration = elapsed(
        F.min(event_time), F.coalesce(first_purchase, F.lit(observed_until)), DAY
    )
    by_user = (
        drop_nulls(events, "user_id")
        .where(event_time < observed_until)
        .groupBy("user_id")
    )
    duration_counts = (
        by_user.agg(
            F.floor(duration).cast("int").alias("wait_days"),
            first_purchase.alias("bought"),
        )
        .groupBy("wait_days")
        .agg(
            F.count("bought").alias("converted"),
            F.count_if(F.isnull("bought")).alias("censored"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per duration in days.
    at_risk = F.sum(F.expr("converted + censored")).over(
        Window.orderBy(F.desc("wait_days"))
    )
    survival = F.product(F.expr("1 - converted / at_risk")).over(
        Window.orderBy("wait_days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "wait_days",
        "at_risk",
        "converted",
        "censored",
        (1 - survival).alias("bought_share"),
    )


def buyer_rfm_scores(events: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_quantiles`` on recency, frequency and spend, by exact rank.

    Ties get the same score. Ranking the distinct values gives the lower bound of each score, so
    only those few thresholds are needed to score the buyers.
    """
    buyers = materialize(
        drop_nulls(filter_event_type(events, PURCHASE), "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count("*").alias("purchases"),
            sum_or_zero(price_cents()).alias("spend_cents"),
        )
    )
    measures = {
        "recency_score": F.unix_micros("last_purchase"),
        "frequency_score": F.col("purchases"),
        "spend_score": F.col("spend_cents"),
    }
    unpivoted = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    counts = materialize(unpivoted.groupBy("measure", "value").count())
    ranked = (
        OrderedGroups.of(counts, ["measure"], ["value"])
        .scan(below=sum_before("count"))
        .rows
    )
    score = 1 + F.floor(num_quantiles * F.col("below") / F.lit(buyers.count()))
    thresholds = (
        ranked.groupBy("measure", score.alias("score")).agg(F.min("value")).collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for name, quantile, lower_bound in sorted(thresholds):
        scores[name] = F.when(measures[name] >= lower_bound, quantile).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def link_users_by_session(events: DataFrame) -> DataFrame:
    """Group user ids into connected components by shared session, ignoring missing session ids.

    Each user is linked only to the session's smallest user id, which avoids pairwise edges.
    """
    session_users = drop_nulls(events, "user_id").select("user_session", "user_id")
    linkable = session_users.where(~F.col("user_session").isin(*MISSING_SESSION_IDS))
    shared_sessions = (
        linkable.groupBy("user_session")
        .agg(F.min("user_id").alias("target"), F.max("user_id").alias("largest"))
        .where(F.col("target") < F.col("largest"))
        .drop("largest")
    )
    edges = join_lookup(linkable, shared_sessions, ["user_session"]).withColumnRenamed(
        "user_id", "source"
    )
    components = connected_components(edges).toDF("user_id", "group_id", "group_size")
    return (
        session_users.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
        .fillna({"group_size": 1})
    )
