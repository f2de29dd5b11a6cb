"""Distributed prefix sums over hash-ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.plans.joins import join_lookup

_RANGES_PER_TASK = 8


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    fraction: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each ``group_col`` group.

    ``order_cols`` must start with a 64-bit hash. Hashes are uniform, so each group is split into
    even ranges without sampling, their number proportional to the group's ``fraction`` of all rows.
    Each range is sorted independently and offset by the total of the preceding ranges. ``df`` is
    read twice.
    """
    n_ranges = F.ceil(
        fraction * _RANGES_PER_TASK * settings.get_shuffle_parallelism(df.sparkSession)
    )
    normalized_hash = F.shiftright(order_cols[0], 32) / 2.0**32 + 0.5
    df = df.withColumn("key_range", F.floor(normalized_hash * n_ranges))
    range_keys = [group_col, "key_range"]
    range_offsets = (
        df.groupBy(*range_keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *range_keys,
            _exclusive_prefix_sum(F.col("total"), [group_col], ["key_range"]).alias(
                "range_start"
            )
        )
    )
    prefix_sum = F.col("range_start") + _exclusive_prefix_sum(
        value, range_keys, order_cols
    )
    with_offsets = join_lookup(df, range_offsets, range_keys, null_safe=True)
    return with_offsets.withColumn(output_col, prefix_sum).drop(
        "key_range", "range_start"
    )


def _exclusive_prefix_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(window))
