"""Tests for the session summary and dashboard against hand-computed results."""

import pytest

from shoptrail.operators import dashboard, sessions
from tests.builders import at, event, make_events_df
from tests.comparison import assert_same_rows, collect_normalized_rows

FIELDS = ("user_session", "user_id", "event_time", "event_type", "brand", "product_id")
EVENTS = [
    ("quick", 1, at(0), "view", "acme", 1),
    ("quick", 1, at(0.5), "cart", "acme", 1),
    ("quick", 1, at(1), "purchase", "acme", 1),
    ("single", 2, at(10), "view", "a-data", 2),
    ("shared", 3, at(20), "view", "a-data", 2),
    ("shared", 3, at(25), "view", "a-data", 2),
    ("shared", 4, at(26), "purchase", "a-data", 2),
    (None, 5, at(30), "purchase", "ACME", 3),
    ("timeless", 6, None, None, "acme", 1),
    ("anonymous", None, at(60), "view", "acme", 1),
    ("anonymous", None, at(75), "Purchase", "acme", 1),
    ("repeated", 7, at(120), "purchase", "acme", None),
    ("repeated", 7, at(150), "cart", "acme", 1),
    ("repeated", 7, at(150), "cart", "acme", 1),
]

# Newest first: session, user, duration in minutes, event count, cart flag, purchase flag.
EXPECTED_SUMMARY = [
    ("timeless", 6, None, 1, False, False),
    ("repeated", 7, 30.0, 3, True, True),
    ("anonymous", None, 15.0, 2, False, False),
    ("shared", 4, 0.0, 3, False, True),
    ("shared", 3, 5.0, 3, False, True),
    ("single", 2, 0.0, 1, False, False),
    ("quick", 1, 1.0, 3, True, True),
]


@pytest.fixture
def events(spark):
    return make_events_df(
        spark, [event(**dict(zip(FIELDS, row, strict=True))) for row in EVENTS]
    )


def test_durations_are_per_user_while_counts_and_flags_are_per_session(events):
    latest = sessions.latest_sessions(sessions.session_summary(events), n=10)
    expected = [(rank, *row) for rank, row in enumerate(EXPECTED_SUMMARY, start=1)]
    assert (
        collect_normalized_rows(latest.drop("session_start", "session_end")) == expected
    )


def test_computes_all_dashboard_metrics(events):
    panels = {
        "events": [("views", 5.0), ("carts", 3.0), ("purchases", 4.0)],
        "sessions": [
            ("avg_duration_minutes", 8.5),
            ("total_sessions", 7.0),
            ("conversion_rate", 400 / 7),
        ],
        "brands": [("Acme", 2.0), ("Acme", 1.0), ("A-Data", 1.0)],
        "products": [
            ("ACME - 3", 1.0),
            ("a-data - 2", 1.0),
            ("acme - 1", 1.0),
            (None, 1.0),
        ],
        "durations": [
            ("0-1 Mins", 2.0),
            ("1-5 Mins", 1.0),
            ("5-15 Mins", 1.0),
            ("15-30 Mins", 1.0),
            ("30+ Mins", 2.0),
        ],
    }
    expected = [
        (panel, position, *metric)
        for panel, metrics in panels.items()
        for position, metric in enumerate(metrics, start=1)
    ]
    assert_same_rows(
        dashboard.dashboard(events, sessions.session_summary(events)), expected
    )


def test_rankings_are_sorted_and_respect_limit_and_event_type(events):
    assert collect_normalized_rows(dashboard.top_brands(events, 2)) == [
        (1, "Acme", 2),
        (2, "Acme", 1),
    ]
    assert collect_normalized_rows(dashboard.top_products(events, 5, "cart")) == [
        (1, "acme - 1", 3)
    ]
    assert collect_normalized_rows(dashboard.most_viewed_products(events)) == [
        (1, 2, 3),
        (2, 1, 2),
    ]


def test_buckets_are_sorted_by_duration_not_label(events):
    histogram = dashboard.duration_histogram(
        sessions.session_bounds(events), edges=[2, 10, 12]
    )
    expected = [(1, "0-2 Mins", 3), (2, "2-10 Mins", 1), (4, "12+ Mins", 3)]
    assert collect_normalized_rows(dashboard.order_buckets(histogram)) == expected
