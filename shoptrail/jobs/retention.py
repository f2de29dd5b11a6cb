"""Delete events to enforce data retention and fulfill user erasure requests.

Both jobs return the superseded folders that still contain deleted rows. These were written by other
runs and are left for their owner to remove.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.folders import Folder
from shoptrail.functions.measures import sum_columns
from shoptrail.operators.sessions import session_summary
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.scratch import materialize
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.tables import KeyedTable, VersionedTable

TOTALS_KEY = ("event_type", "brand", "product_id")

_TOTALS_SCHEMA = (
    "event_type string, brand string, product_id long, event_count long, is_new boolean"
)


def read_expired_totals(event_table: EventTable) -> DataFrame:
    """Return the ``event_count`` of expired events per event type, brand and product."""
    totals_table = _totals_table(event_table)
    totals_df = totals_table.read()
    if totals_table.exists() and not event_table.has_write(
        totals_table.last_write_name()
    ):
        totals_df = totals_df.where("NOT is_new")
    return totals_df.groupBy(*TOTALS_KEY).agg(*sum_columns("event_count"))


def expire_events(event_table: EventTable, cutoff: datetime) -> list[Folder]:
    """Delete events older than ``cutoff`` and add their counts to :func:`read_expired_totals`.

    Events with a null ``event_time`` are retained. The new totals are written first but take effect
    only once the event table commits a rewrite of the same name, so an interrupted run neither
    loses nor double-counts events.
    """
    events = event_table.read_all_columns()
    is_expired = F.col("event_time") < cutoff
    new_totals = materialize(events.where(is_expired).groupBy(*TOTALS_KEY).count())
    if not new_totals.isEmpty():
        write_name = f"expiry-{uuid.uuid4().hex}"
        committed_totals = read_expired_totals(event_table).withColumn(
            "is_new", F.lit(False)
        )
        _totals_table(event_table).replace(
            committed_totals.union(new_totals.select("*", F.lit(True))), write_name
        )
        event_table.rewrite(
            events.where(~is_expired | F.isnull("event_time")), write_name
        )
    _totals_table(event_table).retire()
    return event_table.retire()


@dataclass(frozen=True)
class ErasureResult:
    """The sessions affected by an erasure and the folders that still need to be removed."""

    sessions: DataFrame
    """The ``erased_events`` count for each affected ``user_session``."""
    leftovers: list[Folder]


def erase_users(
    requests: DataFrame, event_table: EventTable, summary_table: KeyedTable
) -> ErasureResult:
    """Delete all events for each requested ``user_id`` and rebuild the session summary.

    Null, duplicate and unknown ids are ignored, and nothing is written if no user matches. Rerunning
    completes an interrupted run. Both tables are read back to verify the erasure.
    """
    requested_users = Lookup.of(requests.select("user_id").distinct())

    def filter_to_users(df: DataFrame) -> DataFrame:
        return join_lookup(df, requested_users, ["user_id"], "left_semi")

    erased_count = F.count("*").alias("erased_events")
    affected_sessions = materialize(
        filter_to_users(event_table.read()).groupBy("user_session").agg(erased_count)
    )
    if has_events := not affected_sessions.isEmpty():
        event_table.rewrite(
            join_lookup(
                event_table.read_all_columns(),
                requested_users,
                ["user_id"],
                "left_anti",
            )
        )
    if summary_table.exists() and (
        has_events or not filter_to_users(summary_table.read()).isEmpty()
    ):
        summary_table.replace(session_summary(event_table.read()))
    for table in (event_table, summary_table):
        if not filter_to_users(table.read()).isEmpty():
            raise RuntimeError(
                f"{table.folder.path} still holds users who asked to be erased."
            )
    return ErasureResult(
        affected_sessions, event_table.retire() + summary_table.retire()
    )


def _totals_table(event_table: EventTable) -> VersionedTable:
    return event_table.side_table("expired", _TOTALS_SCHEMA)
