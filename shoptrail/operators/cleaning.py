"""Event validation and filtering, shared by streaming ingestion and backfills."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import is_missing
from shoptrail.operators.messages import (
    decode_messages,
    may_contain_any,
    with_event_time,
)
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.csv_exports import raw_events

# Reports group by these columns, so events without them are unusable.
REQUIRED_COLUMNS = ("category_code", "brand")


def is_complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check that none of ``columns`` has a missing value. The result is never null."""
    return ~reduce(operator.or_, map(is_missing, columns))


def drop_missing(
    events: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop events with a missing value in any of ``columns``. Retained values are not trimmed."""
    return events.where(is_complete(columns))


def filter_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to the given event types. Matching is case- and whitespace-sensitive."""
    return events.where(F.col("event_type").isin(*event_types))


def drop_nulls(events: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return events.where(reduce(operator.and_, map(F.isnotnull, columns)))


def events_from_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode and clean batch or streaming messages, passing through the columns in ``keep``.

    This is stateless: late, out-of-order and duplicate events are all retained.
    """
    return drop_missing(decode_messages(messages)).select(*keep, *EVENT_COLUMNS)


def events_of_types(messages: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types. A prefilter drops most other messages before decoding."""
    candidates = messages.where(may_contain_any(*event_types))
    return filter_event_type(events_from_messages(candidates), *event_types)


def events_from_csv(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and clean CSV export lines, passing through the columns in ``keep``."""
    return drop_missing(with_event_time(raw_events(lines, keep)))


def rejection_reason() -> Column:
    """Return the reason a decoded message is rejected, or null if it is valid."""
    return (
        F.when(payload_bytes() == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(is_missing("category_code"), "missing_category")
        .when(is_missing("brand"), "missing_brand")
    )


def payload_bytes() -> Column:
    """Return the message payload size in bytes, or 0 if the payload is null."""
    return F.zeroifnull(F.octet_length("msg_value")).cast("long")
