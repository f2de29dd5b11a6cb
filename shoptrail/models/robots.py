"""Unsupervised detection of robot sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import sum_columns
from shoptrail.functions.times import HOUR, MINUTE, period_index
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, MISSING_SESSION_IDS, PURCHASE, SESSION_KEY

# The upper quantile and its z-score under a normal distribution.
_UPPER_QUANTILE, _UPPER_DEVIATIONS = 0.95, 1.645
# Floor the standard deviation so small differences in a near-constant feature are not outliers.
_MIN_DEVIATION = 0.25


def score_robot_sessions(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return activity counts, a ``robot_score`` and an ``is_robot`` flag per session and user.

    The baseline is estimated from quantiles, so it is robust to a few extreme sessions. The score
    is the root mean square of a session's z-scores, clipped below at zero, for event volume,
    active hours, event rate and events per cart or purchase event.

    A user's events without a session id are scored together. Events that also lack a user id come
    from many visitors, so they get a null score and are never flagged.
    """
    is_missing_session = F.coalesce(
        F.col("user_session").isin(*MISSING_SESSION_IDS), F.lit(True)
    )
    is_unattributed = is_missing_session & F.isnull("user_id")
    sessions = materialize(_aggregate_session_activity(events))
    features = _robot_features()
    quantiles = [
        F.percentile_approx(feature, [0.5, _UPPER_QUANTILE], 1000)
        for feature in features
    ]
    baselines = sessions.where(~is_unattributed).agg(*quantiles).first()
    squared_z_scores = [
        F.pow(_clipped_robust_z_score(feature, *(baseline or (0.0, 0.0))), 2)
        for feature, baseline in zip(features, baselines, strict=True)
    ]
    score = F.when(
        ~is_unattributed, F.sqrt(sum(squared_z_scores) / len(squared_z_scores))
    )
    scored = sessions.withColumn("robot_score", score)
    return scored.withColumn(
        "is_robot", ~is_unattributed & (F.col("robot_score") > threshold)
    )


def drop_robot_sessions(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop event or summary rows from sessions that ``scores`` flags as robots."""
    robots = scores.where("is_robot").select(*SESSION_KEY)
    return join_lookup(df, robots, SESSION_KEY, "left_anti", null_safe=True)


def _aggregate_session_activity(events: DataFrame) -> DataFrame:
    """Aggregate counts per session. Active minutes use an hourly bitmask, not a distinct count."""
    minute = F.pmod(period_index("event_time", MINUTE), F.lit(HOUR // MINUTE)).cast(
        "int"
    )
    hourly_activity = (
        events.withColumn("minute", minute)
        .groupBy(*SESSION_KEY, period_index("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type").isin(CART, PURCHASE)).alias("buying_events"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, minute)"))).alias(
                "active_minutes"
            ),
        )
    )
    return hourly_activity.groupBy(*SESSION_KEY).agg(
        *sum_columns("event_count", "buying_events", "active_minutes"),
        F.count("hour").alias("active_hours"),
    )


def _robot_features() -> list[Column]:
    """Return log-scaled features that are higher for robots than for humans."""
    event_count = F.col("event_count")
    return [
        F.log(event_count),
        F.log1p("active_hours"),
        F.zeroifnull(F.log(F.try_divide(event_count, "active_minutes"))),
        F.log(event_count / (1 + F.col("buying_events"))),
    ]


def _clipped_robust_z_score(
    feature: Column, median: float, upper_quantile: float
) -> Column:
    stddev = max((upper_quantile - median) / _UPPER_DEVIATIONS, _MIN_DEVIATION)
    return F.greatest((feature - median) / stddev, F.lit(0.0))
