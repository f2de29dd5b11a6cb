"""Forecast next week's hourly views per department."""

from collections import defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, MICROSECOND, elapsed
from shoptrail.operators.cleaning import filter_event_type
from shoptrail.plans.scratch import materialize
from shoptrail.schema import VIEW

_WEEK_DAYS = 7
_DAY_HOURS = 24
_WEEK_HOURS = _WEEK_DAYS * _DAY_HOURS


def forecast_hourly_views(
    events: DataFrame, start: datetime, decay: float = 0.85
) -> DataFrame:
    """Return forecast and actual views per department for the 168 hours from ``start``.

    A department is the first level of a category code. Its expected views are its share of all
    past views times the shop-wide baseline for that hour of the week. Each past week is weighted
    ``decay`` times as much as the next week with any views. The forecast is the median of a
    Poisson distribution with that mean, which minimizes absolute error.
    """
    hour = F.col("hour")
    hourly_counts = materialize(
        filter_event_type(events, VIEW)
        .select(
            F.substring_index("category_code", ".", 1).alias("department"),
            F.floor(elapsed(F.lit(start), "event_time", HOUR)).alias("hour"),
        )
        .where(hour < _WEEK_HOURS)
        .groupBy("department", "hour")
        .agg(F.count("*").alias("views"))
    )
    history = hourly_counts.where(hour < 0)
    weeks = _collect_weekly_views(history)
    views = np.array([*weeks.values()])
    recency_weights = decay ** np.arange(len(weeks), dtype=float)
    per_view_weights = recency_weights / max(
        recency_weights @ views.sum(axis=(1, 2)), 1
    )
    weights = F.map_from_arrays(F.lit(np.array([*weeks])), F.lit(per_view_weights))
    baseline = F.posexplode(F.lit(_seasonal_baseline(views, recency_weights))).alias(
        "hour", "usual_views"
    )
    return (
        history.groupBy("department")
        .agg(
            F.sum(F.col("views") * weights[F.floor(hour / _WEEK_HOURS)]).alias("share")
        )
        .select("*", baseline)
        .join(hourly_counts, ["department", "hour"], "left")
        .select(
            "department",
            F.timestamp_micros(
                F.unix_micros(F.lit(start)) + hour * (HOUR // MICROSECOND)
            ).alias("hour_start"),
            F.zeroifnull("views").alias("actual_views"),
            _poisson_median(F.col("usual_views") * F.col("share")).alias(
                "forecast_views"
            ),
        )
    )


def _collect_weekly_views(history: DataFrame) -> dict[int, np.ndarray]:
    """Collect total views by weekday and hour, for week -1 and then each earlier non-empty week.

    Only one value per hour is collected, so the date range bounds the result size.
    """
    weeks = defaultdict(lambda: np.zeros(_WEEK_HOURS), {-1: np.zeros(_WEEK_HOURS)})
    for hour, total in sorted(
        history.groupBy("hour").sum("views").collect(), reverse=True
    ):
        weeks[hour // _WEEK_HOURS][hour % _WEEK_HOURS] = total
    return {
        week: views.reshape(_WEEK_DAYS, _DAY_HOURS) for week, views in weeks.items()
    }


def _seasonal_baseline(views: np.ndarray, recency_weights: np.ndarray) -> np.ndarray:
    """Estimate shop-wide hourly views as weekly level times weekday and hour-of-day seasonality.

    All three are weighted medians, so a past sale or outage does not carry into the forecast.
    Weeks are also weighted by traffic, which suppresses those created by bad timestamps. The
    seasonal factors use add-one smoothing.
    """
    weights = recency_weights * (views.sum(axis=(1, 2)) + 1)

    def weighted_median(sum_axes: int | tuple[int, ...]) -> np.ndarray:
        totals = views.sum(axis=sum_axes)
        return np.quantile(totals, 0.5, axis=0, weights=weights, method="inverted_cdf")

    seasonality = np.outer(weighted_median(2) + 1, weighted_median(1) + 1).ravel()
    return weighted_median((1, 2)) * seasonality / seasonality.sum()


def _poisson_median(mean: Column) -> Column:
    return F.floor(mean + 1 / 3).cast("double")
