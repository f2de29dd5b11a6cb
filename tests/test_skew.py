"""Check that skew-handling helpers match native Spark and distribute hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.plans.copies import repeat_rows
from shoptrail.plans.joins import Lookup, join_lookup, with_group_aggregates
from shoptrail.plans.ordering import (
    OrderedGroups,
    next_non_null,
    max_before,
    previous_non_null,
    sum_before,
)
from shoptrail.plans.pruning import covering_ranges
from tests.builders import make_df
from tests.comparison import assert_same_rows

ROW_COUNT = 60_000
HOT_KEY = "if(id % 3 = 0, 0, id)"


@pytest.fixture
def many_tasks(configure):
    """Disable shuffle partition coalescing and broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            settings.MIN_SPLIT_ROWS: "500",
            settings.MAX_BROADCAST_BYTES: "0",
        }
    )


def make_range_df(spark, *exprs: str) -> DataFrame:
    return spark.range(0, ROW_COUNT, numPartitions=32).selectExpr(*exprs)


def assert_no_skew(df: DataFrame, column: str) -> None:
    """Assert that no rows are lost and each task computing ``column`` gets under 1/8 of them."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(column)
    )
    row_counts = [partition.rows for partition in partition_stats_df.collect()]
    assert sum(row_counts) == ROW_COUNT
    assert max(row_counts) < ROW_COUNT / 8


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.usefixtures("at_scale")
def test_scans_over_split_groups_match_window_functions(spark, keys):
    rng = Random(0)
    values = [*[None] * 30, *range(-5, 5)]
    groups = [*["hot"] * 40, *[None] * 20, *map(str, range(20))]
    data = [(rng.choice(groups), n, rng.choice(values)) for n in range(400)]
    df = make_df(spark, data, "key string, n int, value long")
    scanned = OrderedGroups.of(df, keys, ["n"]).scan(
        total=sum_before("value"),
        peak=max_before("value"),
        last=previous_non_null("value"),
        next=next_non_null("value"),
    )
    assert scanned.hot is not None

    window = Window.partitionBy(*keys).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "n",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.last("value", True).over(preceding_window),
        F.first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(
        scanned.rows.select("n", "total", "peak", "last", "next"), expected_df
    )


@pytest.mark.usefixtures("at_scale")
def test_with_next_crosses_split_boundaries_but_not_groups(spark):
    # Spark's hash skips nulls, so the first two group keys collide.
    groups = [("hot", None), (None, "hot"), (None, None)]
    data = [(*groups[n % 3], n) for n in range(300)] + [
        ("cold", "", 0),
        ("cold", "", 7),
    ]
    df = make_df(spark, data, "a string, b string, n int")
    ordered = OrderedGroups.of(df, ["a", "b"], ["n"])
    assert ordered.hot.cut_count > len(groups)
    expected_df = df.withColumn(
        "next", F.lead("n").over(Window.partitionBy("a", "b").orderBy("n"))
    )
    assert_same_rows(
        ordered.with_next(next="n").select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize("order", ["id", HOT_KEY], ids=["distinct rows", "equal rows"])
@pytest.mark.usefixtures("many_tasks")
def test_row_numbering_distributes_hot_key_across_tasks(spark, order):
    df = make_range_df(spark, f"{HOT_KEY} AS key", f"{order} AS step")
    numbered_df = OrderedGroups.of(df, ["key"], ["step"]).numbered("place")
    assert_no_skew(numbered_df, "place")
    row_numbers = [
        row.place
        for row in numbered_df.where("key = 0").orderBy("step", "place").collect()
    ]
    assert row_numbers == list(range(1, ROW_COUNT // 3 + 1))


@pytest.mark.usefixtures("many_tasks")
def test_lookup_join_distributes_hot_key_across_tasks(spark):
    lookup_df = make_range_df(spark, "id AS key", "-id AS value")
    joined_df = join_lookup(
        make_range_df(spark, f"{HOT_KEY} AS key"), lookup_df, ["key"]
    )
    assert_no_skew(joined_df.where("value = -key"), "value")


@pytest.mark.usefixtures("many_tasks")
def test_group_aggregates_distribute_hot_key_across_tasks(spark):
    df = make_range_df(spark, f"{HOT_KEY} AS key", "id AS member", "1L AS size")
    enriched_df = with_group_aggregates(df, "key", "member", {"size": F.sum})
    assert_no_skew(
        enriched_df.where(f"size = if(key = 0, {ROW_COUNT // 3}, 1)"), "size"
    )


@pytest.mark.usefixtures("many_tasks")
def test_repeat_rows_distributes_copies_across_tasks(spark):
    counts_df = make_df(
        spark,
        [("hot", ROW_COUNT - 2), ("cold", 2), ("none", 0)],
        "key string, times long",
    )
    assert_no_skew(repeat_rows(counts_df, "times"), "copy_no")


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark, configure):
    configure({settings.MAX_BROADCAST_BYTES: "100000"})
    assert Lookup.of(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    ).fits_broadcast
    assert not Lookup.of(
        spark.range(200).selectExpr("repeat('x', 1000) AS text")
    ).fits_broadcast


def test_ranges_cover_all_days_and_skip_largest_gaps():
    days = [0, 100, 101, 103, 110, 500]
    assert covering_ranges(days, 3) == [(0, 0), (100, 110), (500, 500)]
    assert covering_ranges(days, 1) == [(0, 500)]
    assert covering_ranges([], 3) == []
