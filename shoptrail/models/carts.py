"""Predict cart-to-purchase conversion."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import funnel_counts, valid_price
from shoptrail.functions.times import HOUR, period_index, shift_timestamp
from shoptrail.models.logistic import fit_logistic_regression
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, PURCHASE, SESSION_KEY

_CART_KEY = [*SESSION_KEY, "product_id"]
_USER_HISTORY_COLUMNS = ("views", "carts", "purchases")


def predict_cart_conversion(
    events: DataFrame, cutoff: datetime, horizon: timedelta = HOUR
) -> DataFrame:
    """Score carts from ``cutoff`` on with the probability of being ``purchased`` in ``horizon``.

    A cart is the first add-to-cart event for a product in a session. The model trains on carts
    whose label was known before the cutoff. Its features are the cart's price and the user's
    activity in earlier hours, so a score can be computed as soon as the product is added.
    """
    valid_events = drop_nulls(events, *_CART_KEY, "event_time")
    carts = materialize(
        _label_carts(valid_events, horizon)
        .withColumn("hour", period_index("cart_time", HOUR))
        .join(_prior_event_counts(valid_events), ["user_id", "hour"])
    )
    training_carts = carts.where(shift_timestamp("cart_time", horizon) < cutoff)
    score = fit_logistic_regression(
        training_carts, _feature_columns(), F.col("purchased")
    )
    scoring_carts = carts.where(F.col("cart_time") >= cutoff)
    return scoring_carts.select(
        *_CART_KEY, "cart_time", "purchased", score.alias("score")
    )


def _label_carts(events: DataFrame, horizon: timedelta) -> DataFrame:
    cart_event = F.struct(
        F.col("event_time").alias("cart_time"), valid_price().alias("cart_price")
    )
    first_adds = (
        filter_event_type(events, CART)
        .groupBy(*_CART_KEY)
        .agg(F.min(cart_event).alias("first"))
    )
    carts = Lookup.of(first_adds.select(*_CART_KEY, "first.*"))
    converted = (
        join_lookup(filter_event_type(events, PURCHASE), carts, _CART_KEY)
        .where(
            F.col("event_time").between(
                F.col("cart_time"), shift_timestamp("cart_time", horizon)
            )
        )
        .select(*_CART_KEY, F.lit(True).alias("purchased"))
        .distinct()
    )
    return carts.rows.join(converted, _CART_KEY, "left").fillna({"purchased": False})


def _prior_event_counts(events: DataFrame) -> DataFrame:
    """Return cumulative event counts per user and active hour, excluding the current hour."""
    by_user_hour = events.groupBy(
        "user_id", period_index("event_time", HOUR).alias("hour")
    )
    history_window = Window.partitionBy("user_id").orderBy("hour")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return by_user_hour.agg(*funnel_counts()).withColumns(
        {
            name: F.zeroifnull(F.sum(name).over(history_window))
            for name in _USER_HISTORY_COLUMNS
        }
    )


def _feature_columns() -> list[Column]:
    return [
        F.zeroifnull(F.log("cart_price")),
        F.isnull("cart_price").cast("double"),
        *map(F.log1p, _USER_HISTORY_COLUMNS),
        F.least((F.col("purchases") + 1) / (F.col("carts") + 2), F.lit(1.0)),
    ]
