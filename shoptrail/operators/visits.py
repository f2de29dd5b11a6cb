"""Sessionization of events into visits by inactivity timeout.

Events in the same timeout-sized time bucket always belong to the same visit. They are therefore
pre-aggregated to one span per bucket, and only the spans are sorted. At the default timeout, even
a high-volume crawler produces at most 48 spans a day.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, sum_columns
from shoptrail.functions.times import period_index, shift_timestamp
from shoptrail.operators.cleaning import drop_nulls
from shoptrail.schema import PURCHASE, SESSION_KEY

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def activity_spans(
    events: DataFrame, keys: Sequence[str], timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Aggregate events into partial visits with a start, end, event count and purchase count."""
    return (
        drop_nulls(events, "event_time")
        .groupBy(*keys, period_index("event_time", timeout).alias("period"))
        .agg(
            F.min("event_time").alias("visit_start"),
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("event_count"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
        .drop("period")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Merge spans that overlap or are at most ``timeout`` apart into visits, numbered from 1."""
    window = Window.partitionBy(*keys).orderBy("visit_start")
    max_prev_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = max_prev_end.isNull() | (
        F.col("visit_start") > shift_timestamp(max_prev_end, timeout)
    )
    return (
        spans.withColumn("is_first", is_new_visit)
        .withColumn("visit_no", F.count_if("is_first").over(window))
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *sum_columns("event_count", "purchases"),
        )
    )


def split_sessions_by_inactivity(
    events: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Split each user's events in a session into visits at every gap longer than ``timeout``."""
    spans = activity_spans(drop_nulls(events, "user_session"), SESSION_KEY, timeout)
    visits = merge_spans(spans, SESSION_KEY, timeout)
    return visits.withColumn("has_purchase", F.col("purchases") > 0).drop("purchases")
