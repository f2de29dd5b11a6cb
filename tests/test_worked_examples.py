"""Test report queries on small inputs against hand-computed results, covering ties, boundaries and nulls."""

from datetime import date

import pytest

from shoptrail.queries import named_queries
from tests.builders import at, event, write_data_dir
from tests.comparison import assert_same_rows

MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)
NEXT_MONDAY = date(2025, 4, 14)
DAY, WEEK = 24 * 60, 7 * 24 * 60


def make_event_at(event_type: str, minutes: float | None = 0, **fields) -> dict:
    event_time = None if minutes is None else at(minutes)
    return event(event_type=event_type, event_time=event_time, **fields)


def session(
    session_id: str | None, *steps: tuple[str, float | None], **fields
) -> list[dict]:
    return [make_event_at(*step, user_session=session_id, **fields) for step in steps]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, events: list[dict], expected: list[tuple]
    ) -> None:
        data_dir = write_data_dir(tmp_path, shop_events=events)
        assert_same_rows(named_queries()[query_name](spark, data_dir), expected)

    return assert_query_result


def test_funnel_treats_equal_timestamps_as_ordered(check):
    events = [
        *session("tie", ("view", 0), ("cart", 0), ("purchase", 0), user_id=None),
        *session("cart first", ("cart", 0), ("view", 1), ("purchase", 2)),
        *session("bought first", ("view", 0), ("purchase", 1), ("cart", 2)),
        *session(
            "mid",
            ("cart", 0),
            ("view", 1),
            ("cart", 2),
            ("purchase", DAY),
            ("cart", WEEK),
        ),
        *session("timeless", ("view", None), ("cart", 1)),
        *session(None, ("view", 0)),
    ]
    check("ordered_funnel", events, [(MONDAY, 4, 3, 2, 50.0)])


def test_cart_is_abandoned_without_later_purchase_or_removal_in_session(check):
    events = [
        *session("tie", ("cart", 0), ("remove_from_cart", 0)),
        *session("again", ("cart", 0), ("purchase", 1), price=99.0),
        *(
            make_event_at("cart", 2, user_session="again", price=price)
            for price in (3.0, 4.0, float("nan"))
        ),
        *session("free", ("cart", 0), ("purchase", None), price=0.0),
        *session("nobody", ("cart", 0), user_id=None),
    ]
    expected = [("again", 1, 1, 4, at(2), 4.0), ("free", 1, 1, 1, at(0), None)]
    check("abandoned_carts", events, expected)


def test_cart_recovery_counts_purchases_up_to_one_week_later(check):
    events = [
        make_event_at("cart", user_id=user, price=10.0 * user) for user in (1, 2, 3)
    ]
    for user, minutes in [(1, WEEK), (2, WEEK + 1), (3, -1)]:
        events += session("other", ("purchase", minutes), user_id=user)
    check("cart_recovery", events, [(MONDAY, 3, 1, 60.0, 10.0, 168.0)])


def test_attribution_lookback_window_includes_both_bounds(check):
    events = [
        make_event_at("view", minutes) for minutes in (-1, 0, 0, WEEK, WEEK + 1, None)
    ]
    events += [
        make_event_at("purchase", WEEK, user_id=user) for user in (1, 1, 2, None)
    ]
    expected = [
        (1, 1, at(WEEK), 2, 3, at(0), at(WEEK), float(WEEK)),
        (2, 1, at(WEEK), 1, 0, None, None, None),
    ]
    check("purchase_attribution", events, expected)


def test_bought_together_requires_pair_in_at_least_two_baskets(check):
    baskets = {1: [1, 2, 2], 2: [1, 2, 3], 3: [1, None], 4: [4], None: [2, 3]}
    events = [
        make_event_at("purchase", user_id=u, product_id=p)
        for u, items in baskets.items()
        for p in items
    ]
    check("bought_together", events, [(1, 2, 2, 2 / 3, 1.0, 4 / 3)])


def test_session_paths_collapse_consecutive_repeats_and_break_ties_by_event_type(check):
    events = [
        *session("a", ("purchase", 1), ("cart", 1), ("view", 0), ("view", 1)),
        *session(
            "b", ("view", 0), ("cart", 1), ("wish", 2), ("cart", 3), ("purchase", 4)
        ),
        *session("c", ("view", 0), ("cart", None)),
        *session("d", ("cart", 0)),
        *session("e", ("View", 0)),
    ]
    expected = [
        (1, "view>cart>purchase", 2, 0.5),
        (2, "cart", 1, 0.25),
        (3, "view", 1, 0.25),
    ]
    check("top_session_paths", events, expected)


def test_peak_concurrency_treats_session_end_as_inclusive(check):
    spans = {
        "a": (0, 70),
        "b": (70, 70),
        "c": (80, 90),
        "d": (90, 95),
        "e": (None, None),
    }
    events = [
        make_event_at("view", time, user_session=name)
        for name, span in spans.items()
        for time in span
    ]
    check(
        "peak_concurrent_sessions",
        events,
        [(at(0), 1, 1, at(0)), (at(60), 3, 2, at(70))],
    )


def test_tied_buyers_get_equal_rfm_scores(check):
    purchases = [
        (1, 0, 1.004),
        (2, 0, -5.0),
        (3, 1, 0.5),
        (3, 2, 0.5),
        (None, 9, 9.0),
        (1, None, 9.0),
    ]
    events = [
        make_event_at("purchase", time, user_id=user, price=price)
        for user, time, price in purchases
    ]
    expected = [
        (1, at(0), 1, 100, 1, 1, 2),
        (2, at(0), 1, 0, 1, 1, 1),
        (3, at(2), 2, 100, 4, 4, 2),
    ]
    check("buyer_rfm_scores", events, expected)


def test_price_history_uses_lowest_price_per_timestamp(check):
    observations = [
        (0, 5.0),
        (1, 5.0),
        (1, 7.0),
        (2, 0.0),
        (3, 4.0),
        (4, 5.0),
        (None, 1.0),
    ]
    expected = [
        (at(0), at(3), 5.0, None),
        (at(3), at(4), 4.0, 5.0),
        (at(4), None, 5.0, 4.0),
    ]
    events = [make_event_at("view", time, price=price) for time, price in observations]
    check("price_history", events, [(1, *period) for period in expected])


def test_traffic_at_exactly_three_times_baseline_is_not_an_anomaly(check):
    events = [
        make_event_at("view", day * DAY + hour * 60)
        for day in range(-4, 0)
        for hour in range(4)
    ] * 3
    events += [
        make_event_at("view", hour * 60)
        for hour, n in enumerate((9, 10, 1, 0))
        for _ in range(n)
    ]
    expected_today = [
        (9, 3, "normal"),
        (10, 3, "spike"),
        (1, 3, "normal"),
        (0, 3, "drop"),
    ]
    expected_by_hour = {
        hour: (3 * (hour % 24 < 4), 0, "unknown") for hour in range(-96, 24)
    }
    expected_by_hour |= enumerate(expected_today)
    check(
        "traffic_anomalies",
        events,
        [(at(hours=hour), *row) for hour, row in expected_by_hour.items()],
    )


def test_events_at_price_change_timestamp_count_in_after_window(check):
    events = [
        make_event_at("view", minutes, price=10.0)
        for minutes in (599 - WEEK, 600 - WEEK, 0, 1, 599)
    ]
    events += [
        make_event_at("purchase", minutes, price=5.0)
        for minutes in (600, 601, 600 + WEEK)
    ]
    events += [
        make_event_at("view", time, product_id=2, price=p)
        for time, p in enumerate((1.0, 100.0, 1.0))
    ]
    expected = [
        (1, at(600), 10.0, 5.0, 4, 0, 0, 2, False, False),
        (2, at(1), 1.0, 100.0, 1, 2, 0, 0, True, True),
        (2, at(2), 100.0, 1.0, 2, 1, 0, 0, True, True),
    ]
    check("price_change_effect", events, expected)


def test_price_outliers_differ_tenfold_from_lowest_modal_price(check):
    events = [
        make_event_at("view", price=price)
        for price in (10.0, 10.0, 99.0, 99.0, 1.0, None, -1.0)
    ]
    expected = [(1, 100.0, 1, 1, 10.0, 90.0), (1, 1.0, 1, 0, 10.0, 0.0)]
    check("price_outliers", [*events, make_event_at("purchase", price=100.0)], expected)


def test_purchases_with_missing_session_id_form_one_order(check):
    session_ids = (None, "", '"NaN"', "kept")
    events = [
        make_event_at("purchase", user_session=session_id, price=10.0)
        for session_id in session_ids
    ]
    events += [
        make_event_at("purchase", DAY, user_id=user, price=10.0)
        for user in (1, 2, None)
    ]
    expected = [
        (MONDAY, 2, 4, 40.0, 20.0, 1, 0, 0.0),
        (TUESDAY, 2, 2, 20.0, 10.0, 1, 1, 0.5),
    ]
    check("daily_orders", events, expected)


def test_time_to_first_purchase_removes_censored_users_from_risk_set(check):
    observation_end = 3 * WEEK
    steps_by_user = {
        1: [("purchase", 0)],
        2: [("view", 0), ("purchase", 2 * DAY - 1)],
        3: [("view", observation_end - 1), ("purchase", observation_end)],
        4: [("view", 0), ("purchase", None)],
    }
    events = [
        make_event_at(*step, user_id=user)
        for user, steps in steps_by_user.items()
        for step in steps
    ]
    expected = [(0, 4, 1, 1, 0.25), (1, 2, 1, 0, 0.625), (21, 1, 0, 1, 0.625)]
    check("time_to_first_purchase", events, expected)


def test_revenue_change_breakdown_reconciles_to_the_cent(check):
    sales = [
        (0, None, 1.0),
        (0, None, 1.01),
        (0, 2, 5.0),
        (WEEK, 3, 7.0),
        *[(WEEK, None, 2.0)] * 3,
    ]
    events = [
        make_event_at("purchase", time, product_id=product, price=price)
        for time, product, price in sales
    ]
    expected = [
        (MONDAY, "home.lamp", 701, 0, 0, 0, 701, 0),
        (NEXT_MONDAY, "home.lamp", 1300, 701, 100, 299, 700, 500),
    ]
    check("revenue_change_breakdown", events, expected)
