"""Tests for required and forbidden operators in physical query plans."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from shoptrail import settings
from shoptrail.graphs import walks
from shoptrail.plans.scratch import short_lived_shuffles
from shoptrail.queries import dashboard, named_queries, products
from tests.builders import make_df


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, excluding plans superseded by AQE."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def find_event_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[(.*?)\].*shop_events", plan)


def get_shuffle_ids_on_disk(spark) -> set[str]:
    local_dirs = spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    files = (
        file for local_dir in local_dirs for file in Path(local_dir).glob("*/shuffle_*")
    )
    return {file.name.split("_")[1] for file in files}


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "name",
    [
        "session_summary",
        "session_kpis",
        "dashboard_refresh",
        "daily_shop_report",
        "top_products_per_category",
        "rolling_active_users",
        "approx_heavy_hitters",
    ],
)
def test_events_are_scanned_once(spark, shop_dir, name):
    plan = get_final_plan(named_queries()[name](spark, shop_dir))
    assert len(find_event_scans(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_top_n_pushes_down_filter_and_avoids_global_sort(spark, shop_dir):
    plan = get_final_plan(dashboard.top_brands(spark, shop_dir))
    assert re.findall(r"(\w+)#", *find_event_scans(plan)) == ["event_type", "brand"]
    assert "EqualTo(event_type,purchase)" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, shop_dir):
    plan = get_final_plan(products.trending_products(spark, shop_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_payload_is_decoded_once_across_multiple_filters(spark, shop_dir):
    plan = get_final_plan(named_queries()["cleaning_loss"](spark, shop_dir))
    assert plan.count('"complete":true') == 1


@pytest.mark.parametrize("name", ["session_kpis", "conversion_rate"])
def test_session_metrics_avoid_joins(spark, shop_dir, name):
    plan = get_final_plan(named_queries()[name](spark, shop_dir))
    assert "Join" not in plan
    assert ("event_time" in find_event_scans(plan)[0]) == (name == "session_kpis")


def test_latest_sessions_applies_limit_before_join(spark, configure, shop_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(named_queries()["latest_sessions"](spark, shop_dir))
    assert re.findall(r"\w+Join|TakeOrdered", plan) == [
        "BroadcastHashJoin",
        "TakeOrdered",
    ]


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="small graph"),
        pytest.param(
            {settings.MAX_BROADCAST_BYTES: "10000"}, id="few nodes and many edges"
        ),
        pytest.param({settings.MIN_SPLIT_ROWS: "30"}, id="hot nodes"),
    ],
)
def test_random_walk_avoids_broadcasts_and_scans_edges_once(spark, configure, limits):
    configure(limits)
    descending_edges = [
        (source, target, 0.5 / source)
        for source in range(60)
        for target in range(source)
    ]
    edges_df = make_df(
        spark,
        [(0, 0, 0.5), *descending_edges],
        "source long, target long, weight double",
    )
    one_step_success_df = spark.range(60).selectExpr("id AS node", "0.25D AS value")

    probabilities_df = walks.compute_success_probability(
        edges_df, one_step_success_df, steps=4
    )
    plan = get_final_plan(probabilities_df)
    assert dict(probabilities_df.collect()) == pytest.approx(
        dict.fromkeys(range(60), 15 / 32)
    )
    assert plan.count("BroadcastExchange") == 0
    assert len(re.findall(r"FileScan parquet \[source", plan)) == 1


def test_short_lived_shuffles_cleans_up_only_shuffles_in_scope(spark):
    initial_ids = get_shuffle_ids_on_disk(spark)
    with short_lived_shuffles(spark):
        scoped_df = spark.range(10).repartition(2)
        scoped_df.collect()
    unscoped_df = spark.range(20).repartition(2)
    unscoped_df.collect()

    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while (
        len(get_shuffle_ids_on_disk(spark) - initial_ids) > 1
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert len(get_shuffle_ids_on_disk(spark) - initial_ids) == 1
