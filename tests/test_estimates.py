"""Tests for sketches and sampling against exact counts."""

import math
from itertools import combinations

import pytest

from shoptrail.operators.sketches import sample_whole_sessions
from shoptrail.queries import estimates, live
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop_data import ShopData
from tests.comparison import assert_same_rows, fetch_rows, collect_normalized_rows


def about(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_weekly_and_all_time_brand_reach_are_within_tolerance(spark, any_dir):
    exact = fetch_rows(
        any_dir,
        f"""
        WITH {sql.STORED_EVENTS}
        SELECT brand, date_trunc('week', event_time)::DATE AS week,
            count(*), count(DISTINCT user_id)
        FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY brand, ROLLUP (week)
        """,
    )
    actual = {
        row[:3]: row[3]
        for row in collect_normalized_rows(estimates.approx_brand_reach(spark, any_dir))
    }
    assert actual == {row[:3]: about(row[3]) for row in exact}


def test_daily_visitors_are_within_tolerance(spark, any_dir):
    exact = fetch_rows(
        any_dir,
        f"""
        WITH {sql.STREAMED_EVENTS}
        SELECT event_time::DATE, count(*), count(DISTINCT user_id), count(DISTINCT user_session)
        FROM ev WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY 1
        """,
    )
    actual = sorted(
        collect_normalized_rows(live.live_approx_daily_visitors(spark, any_dir))
    )
    assert actual == [(*row[:2], *map(about, row[2:])) for row in exact]


def test_duration_percentiles_are_within_rank_error_tolerance(spark, any_dir):
    exact = fetch_rows(
        any_dir,
        f"""
        WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE}
        SELECT session_start::DATE, list_sort(list(session_duration_minutes))
        FROM summary WHERE session_start IS NOT NULL GROUP BY ALL ORDER BY 1
        """,
    )
    actual = sorted(
        collect_normalized_rows(estimates.approx_duration_percentiles(spark, any_dir))
    )
    assert [row[:2] for row in actual] == [
        (day, len(durations)) for day, durations in exact
    ]
    for (_, count, *percentiles), (_, durations) in zip(actual, exact, strict=True):
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.003) * count), 1)
            assert (
                estimate
                in durations[min_rank - 1 : math.ceil((quantile + 0.003) * count)]
            )


def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(spark, any_dir):
    counts = fetch_rows(
        any_dir,
        """
        WITH texts AS (
            SELECT COLUMNS(['user_id', 'user_session', 'product_id', 'brand'])::TEXT
            FROM shop_events
        )
        SELECT name, value, count(*) FROM (UNPIVOT texts ON COLUMNS(*)) GROUP BY ALL
        """,
    )
    exact = {row[:2]: row[2] for row in counts}
    ((total,),) = fetch_rows(any_dir, "SELECT count(*) FROM shop_events")
    actual = {
        row[:2]: row[2]
        for row in collect_normalized_rows(
            estimates.approx_heavy_hitters(spark, any_dir)
        )
    }
    assert actual.keys() >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for key, count in actual.items():
        assert exact[key] >= 0.008 * total and abs(count - exact[key]) <= 0.001 * total


def test_audience_overlap_is_within_tolerance_for_all_top_brand_pairs(spark, any_dir):
    audiences = fetch_rows(
        any_dir,
        """
        SELECT brand, list(user_id) FROM shop_events
        WHERE event_type = 'view' AND user_id IS NOT NULL
        GROUP BY brand ORDER BY -count(*), brand LIMIT 20
        """,
    )
    expected = [
        (a, b, about(len({*users_a, *users_b})), about(len({*users_a} & {*users_b})))
        for (a, users_a), (b, users_b) in combinations(sorted(audiences), 2)
    ]
    assert (
        sorted(
            collect_normalized_rows(estimates.approx_audience_overlap(spark, any_dir))
        )
        == expected
    )


def test_sample_keeps_all_events_for_ten_percent_of_sessions(spark, any_dir):
    events = collect_normalized_rows(ShopData(spark, any_dir).events())
    sample = collect_normalized_rows(estimates.sample_whole_sessions(spark, any_dir))
    sampled_sessions, sessions = (
        {row[-1] for row in rows} - {None} for rows in (sample, events)
    )
    assert_same_rows(sample, [row for row in events if row[-1] in sampled_sessions])
    assert abs(len(sampled_sessions) - len(sessions) / 10) <= math.sqrt(len(sessions))


def test_sample_depends_on_seed_but_not_on_other_events(spark, shop_dir):
    events = ShopData(spark, shop_dir).events()
    cart_filter = "event_type = 'cart'"
    sample = sample_whole_sessions(events)
    expected = [row for row in collect_normalized_rows(sample) if row[1] == "cart"]
    assert_same_rows(
        sample_whole_sessions(events.where(cart_filter).repartition(3)), expected
    )
    assert not sample_whole_sessions(events, seed=1).subtract(sample).isEmpty()
