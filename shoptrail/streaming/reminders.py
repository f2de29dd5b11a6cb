"""Abandoned cart reminders for items that are not purchased in time.

Events are bucketed into periods as long as the wait. A cart event has converted if and only if the
last purchase in its period is at or after it, or the first purchase in the next period is at or
before its due time. Two timestamps per period thus summarize all purchases and avoid a range join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.measures import is_event_type
from shoptrail.functions.times import period_start, shift_timestamp
from shoptrail.operators.cleaning import drop_nulls, filter_event_type
from shoptrail.schema import CART, PURCHASE
from shoptrail.sources.tables import KeyedTable
from shoptrail.streaming.runner import StreamRunner


def reminder_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of pending reminders, each to be sent at its ``due_time``."""
    schema = "user_id long, product_id long, cart_time timestamp, due_time timestamp"
    return KeyedTable(spark, path, schema, ["user_id", "product_id", "cart_time"])


def keep_cart_reminders(
    events: DataFrame,
    reminders: KeyedTable,
    runner: StreamRunner,
    wait: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain a reminder for each cart item that its user has not purchased within ``wait``.

    A matching purchase cancels the reminder even if it arrives late or before its cart event.
    Each batch re-evaluates only the carts of the affected users, products and periods.
    """

    def write_batch(periods: DataFrame, _: str) -> None:
        carts = periods.withColumn("cart_time", F.explode("cart_times"))
        is_converted = F.expr("last_purchase >= cart_time OR next_purchase <= due_time")
        reminders.upsert(
            carts.withColumn("due_time", shift_timestamp("cart_time", wait)),
            None,
            is_converted,
        )

    valid_events = drop_nulls(events, "user_id", "product_id", "event_time")
    periods = _aggregate_by_period(
        filter_event_type(valid_events, CART, PURCHASE), wait
    )
    return runner.with_large_state().maintain(reminders, periods, write_batch, "update")


def _aggregate_by_period(events: DataFrame, wait: timedelta) -> DataFrame:
    """Return cart times, last purchase and next period's first purchase per user, product and period."""
    event_time = F.col("event_time")
    is_purchase = is_event_type(PURCHASE)
    event_period = period_start(event_time, wait)
    periods = F.when(
        is_purchase, F.array(event_period, shift_timestamp(event_period, -wait))
    ).otherwise(F.array(event_period))
    return (
        events.select("*", F.posexplode(periods).alias("back", "period"))
        .groupBy("user_id", "product_id", "period")
        .agg(
            F.collect_set(F.when(~is_purchase, event_time)).alias("cart_times"),
            F.max(F.when(is_purchase & (F.col("back") == 0), event_time)).alias(
                "last_purchase"
            ),
            F.min(F.when(F.col("back") == 1, event_time)).alias("next_purchase"),
        )
    )
