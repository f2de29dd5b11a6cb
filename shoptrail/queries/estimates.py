"""Sketch-based approximate aggregations and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.plans.scratch import new_scratch_path
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import AppendTable


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall distinct users per brand using only stored daily sketches."""
    daily_sketches_df = sketches.daily_brand_sketches(
        ShopData(spark, data_dir).events()
    )
    table = AppendTable(
        spark, new_scratch_path(spark, "brand_sketches"), daily_sketches_df.schema
    )
    table.append(daily_sketches_df)
    return sketches.brand_reach(table.read())


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail session durations, which are robust to very long sessions."""
    return sketches.approx_duration_percentiles(ShopData(spark, data_dir).events())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, sessions, products and brands account for at least 1% of events."""
    return sketches.approx_heavy_hitters(ShopData(spark, data_dir).events())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise viewer overlap among the 20 most viewed brands."""
    return sketches.approx_audience_overlap(ShopData(spark, data_dir).events())


def sample_whole_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of sessions."""
    return sketches.sample_whole_sessions(ShopData(spark, data_dir).events())
