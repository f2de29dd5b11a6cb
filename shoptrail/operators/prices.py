"""Product price history and price analysis, derived from events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.measures import funnel_counts, is_event_type, valid_price
from shoptrail.functions.times import WEEK, shift_timestamp, utc_date
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.ordering import (
    SLICE_COLUMN,
    OrderedGroups,
    next_non_null,
    nulls_last,
    previous_non_null,
    sum_before,
)
from shoptrail.plans.scratch import materialize
from shoptrail.schema import PURCHASE, VIEW

# Dates below this fraction of the mean daily event count are attributed to clock errors.
_OUTLIER_DATE_FRACTION = 0.1


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2), using the lowest price on timestamp ties.

    Each period runs from ``valid_from`` to the start of the next; the last is open-ended.
    """
    periods = (
        OrderedGroups.of(
            materialize(_find_candidate_price_changes(events)),
            ["product_id"],
            ["valid_from"],
        )
        .scan(previous_price=previous_non_null("price"))
        .where(~F.col("price").eqNullSafe(F.col("previous_price")))
        .scan(valid_to=next_non_null("valid_from"))
    )
    return periods.rows.select(
        "product_id", "valid_from", "valid_to", "price", "previous_price"
    )


def _find_candidate_price_changes(events: DataFrame) -> DataFrame:
    """Return price changes, plus the first row of each slice of a skewed product.

    Prices rarely change, so this single shuffle leaves few rows for the cross-slice steps.
    """
    observations = drop_nulls(events, "product_id", "event_time").select(
        "product_id",
        F.col("event_time").alias("valid_from"),
        valid_price().alias("price"),
    )
    candidates = OrderedGroups.of(
        drop_nulls(observations, "price"), ["product_id"], ["valid_from"]
    ).rows
    slice_window = Window.partitionBy("product_id", SLICE_COLUMN).orderBy(
        "valid_from", "price"
    )
    for column in ("valid_from", "price"):
        candidates = candidates.withColumn(
            "is_new", _differs_from_previous(column, slice_window)
        ).where("is_new")
    return candidates.select(*observations.columns)


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(window))


def price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find prices at least ``factor`` times higher or lower than the product's modal price.

    The modal price is the most frequent valid price on the product's events; ties use the lowest.
    ``excess_revenue`` is purchase revenue at the outlier price minus that at the modal price.
    """
    priced_events = drop_nulls(
        events.withColumn("price", valid_price()), "product_id", "price"
    )
    price_counts = materialize(
        priced_events.groupBy("product_id", "price").agg(
            F.count("*").alias("event_count"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    price = F.col("price")
    usual_price = F.col("usual_price")
    price_mode = F.min_by(price, F.struct(-F.col("event_count"), price))
    modal_prices = price_counts.groupBy("product_id").agg(
        price_mode.alias("usual_price")
    )
    return (
        join_lookup(price_counts, modal_prices, ["product_id"])
        .where((price >= factor * usual_price) | (factor * price <= usual_price))
        .withColumn("excess_revenue", F.col("purchases") * (price - usual_price))
    )


def price_change_effect(
    events: DataFrame, span: timedelta = WEEK, outlier_factor: float = 10.0
) -> DataFrame:
    """Count a product's views and purchases before and after each :func:`price_history` change.

    Counts cover the ``span`` before ``change_time`` and the ``span`` starting at it. ``is_outlier``
    flags changes by ``outlier_factor`` or more, such as to or from an erroneous price.
    ``is_partial`` flags changes whose windows extend beyond the observation period.
    """
    change_columns = ["product_id", "change_time", "old_price", "new_price"]
    changes = materialize(
        drop_nulls(price_history(events), "previous_price")
        .select("product_id", "valid_from", "previous_price", "price")
        .toDF(*change_columns)
    )
    actions = drop_nulls(
        filter_event_type(events, VIEW, PURCHASE), "product_id", "event_time"
    )
    demand = actions.groupBy("product_id", "event_time").agg(*funnel_counts())

    # Add three window boundary rows per change, each sorted before events with the same timestamp.
    boundaries = [
        shift_timestamp("change_time", offset * span) for offset in (-1, 0, 1)
    ]
    boundary_rows = changes.select(
        "*", F.posexplode(F.array(*boundaries)).alias("edge", "event_time")
    )
    timeline = materialize(boundary_rows.unionByName(demand, allowMissingColumns=True))
    running_totals = OrderedGroups.of(
        timeline, ["product_id"], ["event_time", *nulls_last("edge")]
    ).scan(views_so_far=sum_before("views"), purchases_so_far=sum_before("purchases"))

    def get_running_total(metric: str, boundary_index: int) -> Column:
        return F.max(F.when(F.col("edge") == boundary_index, F.col(f"{metric}_so_far")))

    counts = [
        (get_running_total(metric, index + 1) - get_running_total(metric, index)).alias(
            f"{metric}_{period}"
        )
        for metric in ("views", "purchases")
        for index, period in enumerate(("before", "after"))
    ]
    start_time, end_time = _observation_period_bounds(events)
    return (
        drop_nulls(running_totals.rows, "edge")
        .groupBy(*change_columns)
        .agg(*counts)
        .withColumn(
            "is_outlier",
            F.greatest(*change_columns[2:])
            >= outlier_factor * F.least(*change_columns[2:]),
        )
        .withColumn(
            "is_partial", (boundaries[0] < start_time) | (boundaries[-1] > end_time)
        )
    )


def _observation_period_bounds(events: DataFrame) -> list[Column]:
    """Return the earliest and latest event times, excluding low-volume outlier dates."""
    event_micros = F.unix_micros("event_time")
    by_date = drop_nulls(events, "event_time").groupBy(utc_date("event_time"))
    bounds = (
        by_date.agg(
            F.count("*").alias("n"),
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
        )
        .withColumn("mean", F.avg("n").over(Window.partitionBy()))
        .where(F.col("n") >= _OUTLIER_DATE_FRACTION * F.col("mean"))
        .agg(F.min("first"), F.max("last"))
    )
    return [F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds.first()]
