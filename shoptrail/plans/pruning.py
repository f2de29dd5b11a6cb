"""Predicates for partition pruning and data skipping over a table's history.

They use simple ranges, so Parquet statistics can skip whole files. Only distinct days are
collected to the driver, so the result size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, SECOND, period_index, shift_timestamp

_MAX_RANGES = 16


def build_date_pruning_filter(
    df: DataFrame, time_column: str, date_column: str
) -> Column:
    """Build a predicate matching the UTC dates of all timestamps in ``df``, and possibly others.

    It filters on the date to prune partitions and on the timestamp to skip data within files.
    """
    time = F.col(time_column)
    date = F.unix_date(date_column)
    days = _collect_distinct_days(df, period_index(time, DAY))
    predicate = F.lit(False)
    for first, last in covering_ranges(sorted(days - {None}), _MAX_RANGES):
        predicate |= date.between(first, last)
    predicate &= _overlaps_days(time, time, days - {None})
    return predicate | (date.isNull() & time.isNull()) if None in days else predicate


def build_span_pruning_filter(
    df: DataFrame, start: str, end: str, margin: timedelta
) -> Column:
    """Build a predicate matching at least the time spans within ``margin`` of a span in ``df``."""
    first, last = (
        period_index(t, DAY)
        for t in (shift_timestamp(start, -margin), shift_timestamp(end, margin))
    )
    days = _collect_distinct_days(df, F.explode(F.sequence(first, last)))
    return _overlaps_days(F.col(start), F.col(end), days)


def covering_ranges(days: Sequence[int], max_ranges: int) -> list[tuple[int, int]]:
    """Cover sorted ``days`` with up to ``max_ranges`` inclusive ranges, split at the widest gaps."""
    if not days:
        return []
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    range_starts = [days[0], *(next_day for _, next_day in widest_gaps)]
    range_ends = [*(prev_day for prev_day, _ in widest_gaps), days[-1]]
    return list(zip(range_starts, range_ends, strict=True))


def _collect_distinct_days(df: DataFrame, day: Column) -> set[int | None]:
    return {epoch_day for (epoch_day,) in df.select(day).distinct().collect()}


def _overlaps_days(start: Column, end: Column, days: set[int]) -> Column:
    predicate = F.lit(False)
    for first, last in covering_ranges(sorted(days), _MAX_RANGES):
        predicate |= (end >= _day_start_timestamp(first)) & (
            start < _day_start_timestamp(last + 1)
        )
    return predicate


def _day_start_timestamp(epoch_day: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_day * (DAY // SECOND)))
