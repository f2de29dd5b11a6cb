"""Top-k queries. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.plans.fence import add_optimizer_barrier


def top(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a leading 1-based rank column ``place``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task shuffles only ``n`` rows of a hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def top_shares(
    counts: DataFrame, key: str, item_column: str, count_column: str, n: int
) -> DataFrame:
    """Return the top ``n`` items by count per non-null key, breaking ties by the smaller item.

    Adds the rank ``place`` and ``share``, the item's fraction of the key's total over all items.
    """
    counts = add_optimizer_barrier(counts)
    totals = counts.groupBy(key).agg(F.sum(count_column).alias("total"))
    top_items = top_per_group(
        counts, [key], n, [F.desc(count_column), F.asc(item_column)]
    )
    share = F.col(count_column) / F.col("total")
    return top_items.join(totals, key).select(
        key, "place", item_column, count_column, share.alias("share")
    )


def most_frequent(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the most frequent value of ``column`` per key, breaking ties by the smallest value.

    Values are counted in a shuffle, as ``mode`` would hold all of a key's values in task memory.
    """
    top_value = F.min_by(column, F.struct(-F.col("count"), column))
    return df.groupBy(key, column).count().groupBy(key).agg(top_value.alias(column))
