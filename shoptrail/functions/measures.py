"""Event metrics and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import CART, PURCHASE, VIEW

FUNNEL_STEPS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}


def is_event_type(event_type: str) -> Column:
    """Check for an exact event type match, including case and whitespace. Never returns null."""
    return F.col("event_type").eqNullSafe(event_type)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def valid_price() -> Column:
    """Return the event price if it is finite and positive, otherwise null."""
    price = F.col("price")
    return F.when((price > 0) & (price < float("inf")), price)


def price_cents() -> Column:
    """Convert the valid price to cents, rounded to the nearest integer."""
    return F.round(valid_price() * 100).cast("long")


def buyer() -> Column:
    """Return ``user_id`` for purchase events, otherwise null."""
    return F.when(is_event_type(PURCHASE), F.col("user_id"))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def revenue() -> Column:
    """Sum valid purchase prices as ``revenue``. Each purchase event represents one unit."""
    return sum_or_zero(F.when(is_event_type(PURCHASE), valid_price())).alias("revenue")


def funnel_counts() -> list[Column]:
    """Return ``views``, ``carts`` and ``purchases`` aggregates. They count events, not users."""
    return [
        F.count_if(is_event_type(step)).alias(name)
        for name, step in FUNNEL_STEPS.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum partial aggregates, preserving their column names."""
    return [sum_or_zero(name).alias(name) for name in columns]
