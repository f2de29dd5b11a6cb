"""Predict which existing users will return."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type
from shoptrail.functions.times import DAY, WEEK, elapsed
from shoptrail.models.logistic import fit_logistic_regression
from shoptrail.operators.cleaning import drop_nulls
from shoptrail.schema import PURCHASE

_FEATURE_COLUMNS = (
    "days_away",
    "days_known",
    "days_lately",
    "days_in_season",
    "events",
    "purchases",
)


def predict_returning_users(
    events: DataFrame, cutoff: datetime, horizon: timedelta = 2 * WEEK
) -> DataFrame:
    """Score each user seen before ``cutoff`` with the probability of returning within ``horizon``.

    The model trains on a snapshot from one horizon earlier, whose ``returned`` labels are all
    known by the cutoff.
    """
    valid_events = drop_nulls(events, "user_id", "event_time")
    training = _build_labeled_user_features(valid_events, cutoff - horizon, horizon)
    score = fit_logistic_regression(
        training, [F.log1p(name) for name in _FEATURE_COLUMNS], F.col("returned")
    )
    return _build_labeled_user_features(valid_events, cutoff, horizon).select(
        "user_id", "returned", score.alias("score")
    )


def _build_labeled_user_features(
    events: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label for users seen before ``as_of``."""
    event_age = elapsed("event_time", F.lit(as_of), DAY)
    daily_activity = (
        events.where(F.col("event_time") < as_of + horizon)
        .groupBy("user_id", F.ceil(event_age))
        .agg(
            F.min(event_age).alias("age"),
            F.count("*").alias("events"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    age = F.col("age")

    def mask_future(value: Column) -> Column:
        return F.when(age > 0, value)

    user_features = daily_activity.groupBy("user_id").agg(
        F.bool_or(age <= 0).alias("returned"),
        F.min(mask_future(age)).alias("days_away"),
        F.max(mask_future(age)).alias("days_known"),
        F.sum(mask_future(F.exp(-age / 7))).alias("days_lately"),
        F.sum(mask_future(F.exp(-age / 28))).alias("days_in_season"),
        F.sum(mask_future(F.col("events"))).alias("events"),
        F.sum(mask_future(F.col("purchases"))).alias("purchases"),
    )
    return drop_nulls(user_features, "days_away")
