"""Traffic time series. Window functions run on daily or hourly rows, which bounds their size."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import buyer, funnel_counts, revenue, sum_columns
from shoptrail.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    period_index,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.operators.sessions import session_bounds
from shoptrail.plans.ordering import OrderedGroups, sum_before
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE, SESSION_KEY

_HOURS_PER_DAY = 24


def daily_shop_report(events: DataFrame) -> DataFrame:
    """Report event counts, sessions, users, buyers, revenue and cumulative revenue per UTC date."""
    # Each distinct count multiplies the rows to shuffle, so pre-aggregate events by session.
    sessions = (
        drop_nulls(events, "event_time")
        .groupBy(utc_date("event_time").alias("event_date"), *SESSION_KEY)
        .agg(*funnel_counts(), revenue(), F.max(buyer()).alias("buyer"))
    )
    daily_totals = sessions.groupBy("event_date").agg(
        *sum_columns("views", "carts", "purchases"),
        F.count_distinct("user_session").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("buyer").alias("buyers"),
        *sum_columns("revenue"),
    )
    return daily_totals.withColumn(
        "revenue_to_date", F.sum("revenue").over(Window.orderBy("event_date"))
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Compute peak concurrency, measured at session starts, for each UTC hour with a start.

    A session is open from its first event to its last, inclusive. Concurrency at a given time is
    the running sum of session starts (+1) and ends (-1).
    """
    start_delta = F.struct(
        F.col("session_start").alias("instant"), F.lit(1).alias("change")
    )
    end_delta = F.struct(
        shift_timestamp("session_end", MICROSECOND).alias("instant"),
        F.lit(-1).alias("change"),
    )
    deltas = materialize(
        session_bounds(drop_nulls(events, "event_time"))
        .select(F.inline(F.array(start_delta, end_delta)))
        .groupBy("instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
    )
    timeline = OrderedGroups.of(deltas, [], ["instant"]).scan(
        open_before=sum_before("change")
    )
    concurrency = F.col("open_before") + F.col("change")
    return (
        timeline.rows.where(F.col("started") > 0)
        .groupBy(utc_hour("instant").alias("hour_start"))
        .agg(
            F.sum("started").alias("sessions_started"),
            F.max(concurrency).alias("peak_open"),
            F.min_by("instant", F.struct(-concurrency, "instant")).alias("peak_time"),
        )
    )


def traffic_anomalies(
    events: DataFrame, history_days: int = 7, factor: int = 3
) -> DataFrame:
    """Classify every hour of each day with events against the same hour on preceding days.

    The baseline is their median count, with empty hours counted as 0. An hour is a ``spike`` or a
    ``drop`` if it is over ``factor`` times higher or lower, and ``unknown`` if the baseline is 0.
    """
    counts_by_day = (
        drop_nulls(events, "event_time")
        .groupBy(period_index("event_time", HOUR).alias("hour"))
        .count()
        .groupBy(F.floor(F.col("hour") / _HOURS_PER_DAY).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "counts"
            )
        )
    )
    epoch_hour = F.col("day") * _HOURS_PER_DAY + F.col("clock_hour")
    hours_of_day = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
    hourly_grid = counts_by_day.withColumn("clock_hour", hours_of_day).withColumn(
        "event_count", F.zeroifnull(F.try_element_at("counts", epoch_hour))
    )

    history_window = (
        Window.partitionBy("clock_hour").orderBy("day").rangeBetween(-history_days, -1)
    )
    counts_desc = F.sort_array(
        F.collect_list("event_count").over(history_window), asc=False
    )
    count = F.col("event_count")
    baseline = F.col("usual_count")
    anomaly_label = (
        F.when(baseline == 0, "unknown")
        .when(count > factor * baseline, "spike")
        .when(factor * count < baseline, "drop")
        .otherwise("normal")
    )
    return hourly_grid.select(
        F.timestamp_seconds(epoch_hour * (HOUR // SECOND)).alias("hour_start"),
        count,
        F.zeroifnull(F.get(counts_desc, history_days // 2)).alias("usual_count"),
    ).withColumn("verdict", anomaly_label)


def is_late(allowed_lateness: timedelta = HOUR) -> Column:
    """Check whether an event reached the broker over ``allowed_lateness`` after its event time.

    Unlike a watermark, this is evaluated per message, so one fast client clock cannot make
    other events late.
    """
    return F.col("msg_time") > shift_timestamp("event_time", allowed_lateness)


def hourly_counts(events: DataFrame, allowed_lateness: timedelta = HOUR) -> DataFrame:
    """Count on-time and late events per UTC hour and event type. Requires ``msg_time``."""
    late = is_late(allowed_lateness)
    return (
        drop_nulls(events, "event_time")
        .groupBy(utc_hour("event_time").alias("hour_start"), "event_type")
        .agg(
            F.count_if(~late).alias("on_time_events"),
            F.count_if(late).alias("late_events"),
        )
    )


def sliding_category_sales(
    events: DataFrame, length: str = "60 minutes", slide: str = "15 minutes"
) -> DataFrame:
    """Aggregate purchases and revenue per category over sliding windows (batch or streaming)."""
    sales = (
        filter_event_type(events, PURCHASE)
        .groupBy(F.window("event_time", length, slide), "category_code")
        .agg(F.count("*").alias("purchases"), revenue())
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return sales.select(*bounds, "category_code", "purchases", "revenue")
