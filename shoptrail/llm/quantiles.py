"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically, as in Masson et al.,
"DDSketch" (2019). Its size is logarithmic in the value range and independent of the row count.
Merging adds counts, so the result does not depend on how the data was partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) ** 2


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count values per group and ``bucket``. Values must be non-negative; nulls are skipped."""
    exponent = F.rint(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    bucket = F.when(
        F.col(value_col) > 0, F.pow(F.lit(_BUCKET_GROWTH_FACTOR), exponent)
    ).otherwise(0.0)
    return (
        df.where(F.isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sketches to the coarser grouping given by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's ``count`` and one column per quantile, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    quantile_cols = (
        F.min(F.when(F.col("reached") >= probability, F.col("bucket"))).alias(name)
        for name, probability in probabilities.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
