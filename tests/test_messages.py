"""Tests for message encoding, decoding and cleaning. The corrupted payloads are synthetic."""

import json
import math

import pytest

from shoptrail.operators.cleaning import (
    events_from_messages,
    events_of_types,
    rejection_reason,
)
from shoptrail.operators.messages import decode_messages
from shoptrail.operators.quality import audit_ingest
from shoptrail.queries import steps
from shoptrail.schema import EVENT_COLUMNS, MISSING_MARKER, TRACED_EVENT_SCHEMA
from tests import awkward_shop
from tests.builders import event, make_df, make_messages_df, payload
from tests.comparison import assert_same_rows, collect_normalized_rows


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = [
        ({"brand": " acme "}, {"brand": " acme "}),
        ({"brand": "NaN"}, {"brand": "NaN"}),
        ({"brand": ""}, {"brand": ""}),
        ({"user_session": math.nan}, {"user_session": MISSING_MARKER}),
        ({"event_time": "junk"}, {"event_time": None}),
        ({"category_id": 2000000000000000011}, {"category_id": "2000000000000000011"}),
        ({"product_id": 7.0}, {"product_id": None}),
        ({"product_id": "7"}, {"product_id": None}),
        ({"user_id": 2**63 - 1}, {"user_id": 2**63 - 1}),
        ({"user_id": 2**63}, {"user_id": None}),
        ({"price": 12}, {"price": 12.0}),
        ({"price": math.nan}, {"price": math.nan}),
        ({"price": "NaN"}, {"price": None}),
        ({"price": math.inf}, {"price": None}),
        ({"price": "Infinity"}, {"price": None}),
        ({"price": "9.5"}, {"price": None}),
        ({"device": {"brand": "other"}}, {}),
    ]
    messages_df = make_messages_df(spark, [payload(**raw) for raw, _ in cases])
    expected = [tuple(event(**parsed).values()) for _, parsed in cases]
    assert collect_normalized_rows(
        events_from_messages(messages_df)
    ) == collect_normalized_rows(expected)


def test_price_parses_json_numbers_and_nulls_infinities(spark):
    expected_prices = {
        b"-INF": None,
        b"+INF": None,
        b"-Infinity": None,
        b"1e2": 100.0,
        b"-0.5": -0.5,
    }
    messages_df = make_messages_df(
        spark, [payload().replace(b"9.5", token) for token in expected_prices]
    )
    assert collect_normalized_rows(
        events_from_messages(messages_df).select("price")
    ) == [*zip(expected_prices.values())]


def test_rejection_reason_uses_first_matching_rule(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b"plain text": "malformed",
        b"null": "malformed",
        payload()[:-1]: "malformed",
        payload() + b"{}": "malformed",
        payload() + b', "more": 1': "malformed",
        payload() + b', "more": {}': "malformed",
        payload() + b", " + payload(): "malformed",
        payload() + b"]}": "malformed",
        payload() + b",": "malformed",
        payload() + b'],"x":[1': "malformed",
        payload() + b',{}],"x":[1': "malformed",
        payload() + b'],"complete":true} junk': "malformed",
        b'],"values":[' + payload(): "malformed",
        b"[" + payload() + b"]": "malformed",
        payload().replace(b"acme", b"ac\xffme"): "malformed",
        b"{}": "missing_category",
        payload(category_code=math.nan, brand=None): "missing_category",
        payload(brand=f" {MISSING_MARKER} "): "missing_brand",
        b"\n " + payload(event_time="junk") + b"\r\n": None,
    }
    reasons_df = decode_messages(make_messages_df(spark, expected_reasons)).select(
        "msg_value", rejection_reason()
    )
    assert dict(collect_normalized_rows(reasons_df)) == expected_reasons


def test_message_truncated_at_any_byte_is_malformed(spark):
    full_payload = payload(
        product_id="7", device={"tags": [1, {"a": "]}"}]}, brand="écru"
    )
    messages_df = make_messages_df(
        spark, [full_payload[:end] for end in range(1, len(full_payload))]
    )
    reasons_df = decode_messages(messages_df).select(rejection_reason()).distinct()
    assert collect_normalized_rows(reasons_df) == [("malformed",)]


def test_event_type_filter_handles_unicode_escapes(spark):
    purchase = payload(event_type="purchase")
    variants = [
        rb"purchase",
        rb"\u0070urchase",
        rb"purchas\u0065",
        rb"Purchase",
        rb"purchased",
    ]
    payloads = [purchase.replace(b"purchase", variant) for variant in variants]
    messages_df = make_messages_df(
        spark, [*payloads, payload(brand="purchase"), b"purchase\xff", None]
    )
    purchases_df = events_of_types(messages_df, "purchase").select("event_type")
    assert collect_normalized_rows(purchases_df) == [("purchase",)] * 3


def test_json_encode_emits_strict_json_and_preserves_values(spark, awkward_dir):
    def to_expected_row(row: dict) -> tuple:
        event_time = row["event_time"]
        price = row["price"]
        overrides = {
            "event_time": event_time and f"{event_time:%Y-%m-%d %H:%M:%S.%f}Z",
            "price": price if price is not None and math.isfinite(price) else None,
        }
        return tuple((row | overrides).values())

    json_rows = steps.json_encode(spark, awkward_dir).collect()
    documents = [json.loads(text, parse_constant=pytest.fail) for (text,) in json_rows]
    assert {tuple(document) for document in documents} == {EVENT_COLUMNS}
    actual = [tuple(document.values()) for document in documents]
    assert_same_rows(actual, map(to_expected_row, awkward_shop.stored_events()))


def test_ingest_audit_detects_missing_and_duplicate_events(spark):
    messages_df = make_messages_df(
        spark, [payload(), payload(), payload(), b"junk", b"junk"]
    )
    offsets = [0, 2, 2, 2, 3, 99, None]
    stored_events = [event(msg_partition=0, msg_offset=offset) for offset in offsets]
    report_df = audit_ingest(
        messages_df, make_df(spark, stored_events, TRACED_EVENT_SCHEMA)
    )
    assert [row.asDict() for row in report_df.collect()] == [
        {
            "msg_partition": 0,
            "messages": 5,
            "rejected": 2,
            "stored": 5,
            "missing": 1,
            "surplus": 3,
            "first_missing_offset": 1,
        }
    ]
