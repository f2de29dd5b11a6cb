"""Approximate aggregations in bounded memory, and sampling for cheap exploration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import sum_columns
from shoptrail.functions.times import utc_date
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.operators.dashboard import brand_ranking
from shoptrail.operators.sessions import session_bounds
from shoptrail.schema import VIEW

# Sketches have 2^14 buckets, which gives a standard error of under 1%.
_HLL_LG_CONFIG_K = 14

HEAVY_HITTER_COLUMNS = ("user_id", "user_session", "product_id", "brand")
DURATION_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def _distinct_sketch(column: str) -> Column:
    # Hash values first because the sketch would skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )


def daily_brand_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of users (at most 8 KiB) per brand and UTC date."""
    return (
        drop_nulls(events, "user_id", "event_time")
        .groupBy("brand", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            _distinct_sketch("user_id").alias("user_sketch"),
        )
    )


def brand_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per brand and week. Rows with a null week hold all-time totals."""
    sketches = daily_sketches.withColumn("week_start", F.trunc("event_date", "week"))
    grouped = sketches.groupingSets(
        [["brand", "week_start"], ["brand"]], "brand", "week_start"
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("user_sketch"))
    return grouped.agg(*sum_columns("event_count"), approx_users.alias("approx_users"))


def approx_daily_visitors(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and sessions per UTC date (batch or streaming)."""
    by_date = drop_nulls(events, "event_time").groupBy(
        utc_date("event_time").alias("event_date")
    )
    return by_date.agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_users"),
        F.hll_sketch_estimate(_distinct_sketch("user_session")).alias(
            "approx_sessions"
        ),
    )


def approx_duration_percentiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Count sessions and estimate their p50, p90 and p99 durations in minutes per start date."""
    percentiles = F.percentile_approx(
        "session_duration_minutes",
        list(DURATION_QUANTILES.values()),
        int(1 / rank_error),
    )
    sessions = session_bounds(drop_nulls(events, "event_time"))
    return sessions.groupBy(utc_date("session_start").alias("start_date")).agg(
        F.count("*").alias("session_count"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ),
    )


def approx_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users, sessions, products and brands that occur in at least ``min_share`` of events.

    One scan builds a frequent-items sketch per column. The count error is under a tenth of the
    threshold, so there are no false negatives and nothing below 80% of the threshold is reported.
    """
    k = int(2 / min_share)
    max_items_tracked = int(64 / min_share)
    top_k_aggregates = [
        F.expr(f"approx_top_k({column}, {k}, {max_items_tracked})")
        .cast("array<struct<key_value: string, approx_count: long>>")
        .alias(column)
        for column in HEAVY_HITTER_COLUMNS
    ]
    return (
        events.agg(F.count("*").alias("total"), *top_k_aggregates)
        .unpivot("total", list(HEAVY_HITTER_COLUMNS), "column_name", "top")
        .select("total", "column_name", F.inline("top"))
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_count") >= 0.9 * min_share * F.col("total"))
        )
        .drop("total")
    )


def approx_audience_overlap(events: DataFrame, n: int = 20) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the ``n`` most viewed brands.

    Each audience is aggregated into one theta sketch, so only ``n`` sketches are paired.
    """
    views = drop_nulls(filter_event_type(events, VIEW), "user_id")
    ranking = brand_ranking(VIEW)
    top_brands = ranking.leaders(ranking.count(views), n)
    audiences = (
        views.join(F.broadcast(top_brands), "brand", "left_semi")
        .groupBy("brand")
        .agg(F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
        .agg(
            F.sort_array(F.collect_list(F.struct("brand", "users"))).alias("audiences")
        )
    )
    remaining_audiences = F.slice("audiences", F.col("index") + 2, n)
    pairs = audiences.select("*", F.posexplode("audiences").alias("index", "a")).select(
        "a", F.explode(remaining_audiences).alias("b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", _HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return pairs.select(
        F.col("a.brand").alias("brand_a"),
        F.col("b.brand").alias("brand_b"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def sample_whole_sessions(
    events: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of sessions and return all their events, without a shuffle.

    Sampling depends only on the seed and the session id, so it is stable as the table grows.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "user_session") / 2.0**64 + 0.5
    return drop_nulls(events, "user_session").where(normalized_hash < fraction)
