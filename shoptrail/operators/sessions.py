"""Session aggregations, keyed by the shop's own session ids.

The summary has one row per session and user, and intentionally mixes two grains. Start, end and
duration are per user; the event count and flags are per session, so they repeat for every user in
it. Events with a null session id are excluded. A null user id is treated as a separate user.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, sum_or_zero
from shoptrail.functions.times import duration_minutes
from shoptrail.operators.cleaning import drop_nulls
from shoptrail.plans.joins import join_lookup, with_group_aggregates
from shoptrail.plans.ordering import OrderedGroups, nulls_last
from shoptrail.plans.ranking import top
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, PURCHASE, SESSION_KEY, SUMMARY_COLUMNS

_FLAG_AGGREGATES = {"has_cart_event": F.bool_or, "has_purchase_event": F.bool_or}


def session_bounds(events: DataFrame) -> DataFrame:
    """Compute start, end and duration in minutes per session and user; null if all times are null."""
    return _with_duration(
        drop_nulls(events, "user_session")
        .groupBy(*SESSION_KEY)
        .agg(*_bounds_aggregates())
    )


def session_activity(events: DataFrame) -> DataFrame:
    """Compute each session's total event count and its cart and purchase flags."""
    return (
        drop_nulls(events, "user_session")
        .groupBy("user_session")
        .agg(*_activity_aggregates())
    )


def session_join(bounds: DataFrame, activity: DataFrame) -> DataFrame:
    """Join separately computed bounds and activity into summary rows."""
    return join_lookup(bounds, activity, ["user_session"]).select(*SUMMARY_COLUMNS)


def session_summary(events: DataFrame) -> DataFrame:
    """Build the session summary in one scan of the events. Only aggregated rows are shuffled."""
    return _summary_from_totals(session_totals(events))


def session_totals(events: DataFrame) -> DataFrame:
    """Aggregate bounds, event count and flags at the session-user grain (batch or streaming)."""
    return (
        drop_nulls(events, "user_session")
        .groupBy(*SESSION_KEY)
        .agg(*_bounds_aggregates(), *_activity_aggregates())
    )


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """Build the session summary by merging partial aggregates from :func:`session_totals`."""
    merge_functions = {
        "session_start": F.min,
        "session_end": F.max,
        "total_events": F.sum,
        **_FLAG_AGGREGATES,
    }
    aggregates = (merge(name).alias(name) for name, merge in merge_functions.items())
    return _summary_from_totals(totals.groupBy(*SESSION_KEY).agg(*aggregates))


def compute_summary_upserts(
    new_events: DataFrame, fetch_stored_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the summary rows to upsert for ``new_events``, without reading historical events.

    Returns all rows of every affected session, matching a full rebuild, each with its
    ``merge_action``. ``fetch_stored_rows`` loads the existing summary for a table of session ids.
    """
    new_totals = materialize(session_totals(new_events)).withColumnRenamed(
        "total_events", "new_events"
    )
    stored_summary = fetch_stored_rows(new_totals.select("user_session"))
    user_totals = (
        stored_summary.unionByName(new_totals, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            sum_or_zero("total_events").alias("stored_events"),
            sum_or_zero("new_events").alias("new_events"),
            *(
                aggregate(name).alias(name)
                for name, aggregate in _FLAG_AGGREGATES.items()
            ),
            (F.count("total_events") > 0).alias("was_stored"),
        )
    )
    # Stored rows each repeat the session total (take the max); new counts are per user (sum them).
    session_aggregates = {
        "stored_events": F.max,
        "new_events": F.sum,
        **_FLAG_AGGREGATES,
    }
    upserts = with_group_aggregates(
        user_totals, "user_session", "user_id", session_aggregates
    ).withColumn("total_events", F.col("stored_events") + F.col("new_events"))
    merge_action = F.when(F.col("was_stored"), "updated").otherwise("inserted")
    return _with_duration(upserts).select(
        *SUMMARY_COLUMNS, merge_action.alias("merge_action")
    )


def event_order(events: DataFrame) -> DataFrame:
    """Number each session's events from 1, ordered by time, user and type, with nulls last.

    Events with a null session id are numbered as one group.
    """
    columns = ["user_session", "user_id", "event_time", "event_type"]
    sort_keys = nulls_last("event_time", "user_id", "event_type")
    sessions = OrderedGroups.of(events.select(*columns), ["user_session"], sort_keys)
    return sessions.numbered("event_order").select(*columns, "event_order")


def sessions_by_recency(summary: DataFrame) -> DataFrame:
    """Add a row number (``place``) to the full summary, newest first, for pagination."""
    ranked = OrderedGroups.of(summary, [], _recency_order()).numbered("place")
    return ranked.select("place", *SUMMARY_COLUMNS)


def latest_sessions(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of :func:`sessions_by_recency` without ranking the rest."""
    return top(summary, n, _recency_order())


def latest_sessions_from_events(events: DataFrame, n: int = 5) -> DataFrame:
    """Compute :func:`latest_sessions` from events, aggregating activity for those rows only."""
    latest_bounds = top(session_bounds(events), n, _recency_order())
    session_events = events.select("user_session", "event_type").join(
        F.broadcast(latest_bounds), "user_session"
    )
    return (
        session_events.groupBy(*latest_bounds.columns)
        .agg(*_activity_aggregates())
        .select("place", *SUMMARY_COLUMNS)
    )


def _recency_order() -> list[Column]:
    """Return sort keys: start time descending with nulls first, then session id, then user id."""
    return [
        -F.unix_micros("session_start"),
        F.col("user_session"),
        *nulls_last("user_id"),
    ]


def _summary_from_totals(totals: DataFrame) -> DataFrame:
    summary = with_group_aggregates(
        totals, "user_session", "user_id", {"total_events": F.sum, **_FLAG_AGGREGATES}
    )
    return _with_duration(summary).select(*SUMMARY_COLUMNS)


def _bounds_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
    ]


def _activity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_events"),
        F.bool_or(is_event_type(CART)).alias("has_cart_event"),
        F.bool_or(is_event_type(PURCHASE)).alias("has_purchase_event"),
    ]


def _with_duration(df: DataFrame) -> DataFrame:
    minutes = duration_minutes("session_start", "session_end")
    return df.withColumn("session_duration_minutes", minutes)
