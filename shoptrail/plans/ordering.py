"""Skew-tolerant window functions.

A regular window sorts each group in one task, and a crawler's session can hold a third of all
events. This module range-partitions hot groups into slices by sort key. The window is evaluated
per slice and combined with one small broadcast row of carry-over values from the other slices.
All other groups use a regular window in the same shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.plans.copies import repeat_rows
from shoptrail.plans.joins import join_null_safe
from shoptrail.plans.skew import HotGroups, find_hot_groups

COPIES_COLUMN = "copies"
SLICE_COLUMN = "slice_no"


@dataclass(frozen=True)
class Scan:
    """A window function whose partial results can be combined across slices."""

    column: str
    over: Callable[[str, WindowSpec], Column]
    """Applies the window function, ignoring nulls and excluding the current row."""
    reduce: Callable[[Column, Column], Column]
    """Aggregates a slice to a single value, given the value column and the sort key."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a slice with the carry-over from the other slices."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(column: str) -> Scan:
    """Build a scan that sums ``column`` over the group's preceding rows (0 for the first row)."""
    return Scan(
        column,
        over=lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_frame(window))
        ),
        reduce=lambda value, _: F.sum(value),
        combine=lambda local_sum, carry: local_sum + F.zeroifnull(carry),
    )


def max_before(column: str) -> Scan:
    """Build a scan for the maximum of ``column`` over the group's preceding rows."""
    return Scan(
        column,
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        reduce=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def previous_non_null(column: str) -> Scan:
    """Build a scan for the last non-null value of ``column`` before the current row."""
    return Scan(
        column,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        reduce=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_non_null(column: str) -> Scan:
    """Build a scan for the first non-null value of ``column`` after the current row."""
    return Scan(
        column,
        over=lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        reduce=lambda value, sort_key: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def nulls_last(*columns: str) -> list[Column]:
    """Build ascending, nulls-last sort expressions for :class:`OrderedGroups`."""
    return [expr for name in columns for expr in (F.isnull(name), F.col(name))]


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped and ordered DataFrame prepared for scans. Successive scans share one shuffle.

    ``rows`` has two extra columns. ``SLICE_COLUMN`` is null unless the group was split.
    ``COPIES_COLUMN`` is the number of input rows that a row represents: if a row has too many
    duplicates for one task, duplicates are collapsed beforehand.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    hot: HotGroups | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Group ``df`` by ``keys`` and sort by ``order_by``, ascending with nulls first.

        Rows that tie on the sort key must be exact duplicates. ``df`` is read several times, so
        materialize it first if it is expensive to compute.
        """
        hot_groups = find_hot_groups(df, keys, order_by)
        if hot_groups and hot_groups.has_heavy_ties:
            df = df.groupBy(*df.columns).agg(F.count("*").alias(COPIES_COLUMN))
        else:
            df = df.withColumn(COPIES_COLUMN, F.lit(1).cast("long"))
        if hot_groups is None:
            return cls(
                df.withColumn(SLICE_COLUMN, F.lit(None).cast("int")),
                keys,
                order_by,
                hot_groups,
            )
        return cls(
            hot_groups.with_slice_no(df, SLICE_COLUMN), keys, order_by, hot_groups
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; subsequent scans see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_next(self, **columns: str) -> DataFrame:
        """Add the next row's value of each column, which must be a non-null, named sort column.

        Unlike a scan, this needs no second pass: a slice's upper boundary is its next row.
        """
        leads = {
            name: F.lead(column).over(self._in_slice)
            for name, column in columns.items()
        }
        if self.hot is None:
            return self.rows.withColumns(leads)
        boundary = F.get(self.hot.cuts, F.col(SLICE_COLUMN))
        key_matches = (boundary[key].eqNullSafe(F.col(key)) for key in self.keys)
        next_row = F.when(
            reduce(operator.and_, key_matches, boundary.isNotNull()), boundary
        )
        return self.rows.withColumns(
            {
                name: F.coalesce(leads[name], next_row[column])
                for name, column in columns.items()
            }
        )

    def scan(self, **scans: Scan) -> Self:
        """Add one new column per scan."""
        df = self.rows.withColumns(
            {
                name: scan.over(scan.column, self._in_slice)
                for name, scan in scans.items()
            }
        )
        if self.hot is None:
            return replace(self, rows=df)

        carry_names = {name: f"{name}_in_other_slices" for name in scans}
        carry_df = self._over_other_slices(scans).withColumnsRenamed(carry_names)
        df = join_null_safe(
            df, F.broadcast(carry_df), [*self.keys, SLICE_COLUMN], "left"
        )
        combined = {
            name: scan.combine(F.col(name), F.col(carry_names[name]))
            for name, scan in scans.items()
        }
        return replace(self, rows=df.withColumns(combined).drop(*carry_names.values()))

    def numbered(self, output_column: str) -> DataFrame:
        """Return every input row with its 1-based row number per group in ``output_column``."""
        df = self.scan(rows_before=sum_before(COPIES_COLUMN)).rows
        if self.hot and self.hot.has_heavy_ties:
            df = repeat_rows(df, COPIES_COLUMN)
        else:
            df = df.withColumn("copy_no", F.lit(1))
        row_number = F.col("rows_before") + F.col("copy_no")
        return df.withColumn(output_column, row_number).drop(
            "rows_before", "copy_no", COPIES_COLUMN, SLICE_COLUMN
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _over_other_slices(self, scans: dict[str, Scan]) -> DataFrame:
        """Run the scans over slice aggregates. Returns one row per slice, so few per task."""
        sort_key = F.struct(*self.order)
        slice_aggs = (
            self.rows.where(self.hot.is_hot)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    s.reduce(F.col(s.column), sort_key).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return slice_aggs.withColumns(
            {name: scan.over(name, window) for name, scan in scans.items()}
        )
