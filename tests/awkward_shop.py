"""Synthetic shop data for tests, with deliberately malformed messages and CSV exports.

Values are drawn from small sets, so ties, duplicates and boundary values are common. The data is
skewed: a third of the events belong to one crawler.
"""

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from shoptrail.schema import EVENT_COLUMNS, MISSING_MARKER
from tests.builders import at, event, make_line_rows

_SESSION_IDS = [None, "", MISSING_MARKER, "S1", " s1", "é", "～", "\U0001f6d2"]
_EVENT_TYPES = [
    *["view"] * 6,
    *["cart", "purchase"] * 3,
    "remove_from_cart",
    "View",
    "view ",
    None,
]
_BRANDS = [
    *(
        "acme",
        "ACME",
        " acme ",
        "a-data",
        "o'neil x.y",
        "3m LG",
        "ab_cd",
        "",
        "  ",
        "NaN",
    ),
    *(f"\t{MISSING_MARKER}", "écru", "écru", 'say "hi", then\\', "～", "\U0001f6d2"),
    "long " * 700,
]
_CATEGORY_CODES = [
    "a.b.c",
    "a.b",
    "a",
    "a..b",
    ".a.",
    "",
    "...",
    "A.b",
    " a.b",
    "x.y.z.w.v",
]
_PRICES = [9.5, 9.5, 9.5, 19.99, 0.004, 1e7, 0.0, -0.0, -3.0, math.nan, math.inf, None]
_MALFORMED_PAYLOADS = [
    *(None, b"", b" ", b"{}", b"[]", b"null", b"7", b"heartbeat", b"\x8b\xfd"),
    b'{"brand": "acme", "category_code": "a"',
    b'{"brand": "acme", "category_code": "a"} and more',
    b'{"brand": "acme", "category_code": "a"}{}',
    b'[{"brand": "acme", "category_code": "a"}]',
    b"{'brand': 'acme', 'category_code': 'a'}",
    b'{"brand": "ac\xffme", "category_code": "a"}',
    b'{"Brand": "acme", "category_code": "a", "device": {"brand": "acme"}}',
]


def stored_events() -> list[dict]:
    chained_sessions = [
        event(user_session=f"link{index}", user_id=100 + (index + offset) * 7 % 23)
        for index in range(22)
        for offset in (0, 1)
    ]
    large_baskets = [
        event(
            event_type="purchase", user_session=f"bulk{start_id}", product_id=product_id
        )
        for start_id in (2, 60, 125)
        for product_id in range(start_id, start_id + 70)
    ]
    shared_session = [
        event(user_session=MISSING_MARKER, user_id=user_id)
        for user_id in range(200, 280)
    ]
    duplicates = [event(user_session="crawler", user_id=9, event_time=at(30))] * 150
    return (
        _generate_events(Random(1), 900)
        + chained_sessions
        + large_baskets
        + shared_session
        + duplicates
    )


def messages() -> list[dict]:
    rng = Random(2)
    records = [
        (row["event_time"] or at(), _encode_payload(rng, row))
        for row in _generate_events(rng, 600)
    ]
    records += rng.choices(records, k=60) + [
        (at(), payload) for payload in _MALFORMED_PAYLOADS
    ]
    rng.shuffle(records)
    delays = [
        timedelta(seconds=seconds) for seconds in (-5, 0, 2, 3600, 3600.000001, 90_000)
    ]
    return [
        {
            "msg_partition": rng.choice([0, 0, 0, 1, 4]) if payload else 9,
            "msg_offset": 3 * index + rng.randrange(3),
            "msg_time": event_time + rng.choice(delays),
            "msg_value": payload,
        }
        for index, (event_time, payload) in enumerate(records)
    ]


def csv_lines() -> list[dict]:
    rng = Random(3)
    headers = {
        "plain.csv": EVENT_COLUMNS,
        "Reversed.csv": EVENT_COLUMNS[::-1],
        "wide.csv": ("channel", *EVENT_COLUMNS, "channel"),
        "no_price.csv": [name for name in EVENT_COLUMNS if name != "price"],
        "twice.csv": (*EVENT_COLUMNS, "brand"),
        "shouting.csv": [name.upper() for name in EVENT_COLUMNS],
        "headless.csv": EVENT_COLUMNS,
    }
    existing_events = stored_events()
    files = {"header_only.csv": [_format_csv_line(rng, EVENT_COLUMNS)]}
    for name, header in headers.items():
        rows = _generate_events(rng, 40) + rng.choices(existing_events, k=20)
        lines = [
            _format_csv_line(rng, _generate_csv_fields(rng, row, header))
            for row in rows
        ]
        files[name] = [_format_csv_line(rng, header), *lines, "", " ", ",", *lines[-8:]]
    dropped_header = ("headless.csv", 1)
    return [
        row
        for row in make_line_rows(files)
        if (row["file_name"], row["line_no"]) != dropped_header
    ]


def _generate_events(rng: Random, count: int) -> list[dict]:
    return [_generate_event(rng) for _ in range(count)]


def _generate_event(rng: Random) -> dict:
    visit_id = rng.randrange(60)
    session_id = f"s{visit_id}"
    user_id = visit_id % 12
    day = [0, 1, 6, 7, 8, 14, 28][visit_id % 7]
    if rng.random() < 0.2:
        session_id = rng.choice(_SESSION_IDS)
        user_id = rng.choice([None, 1, -2, 2**53 + 1])
    if rng.random() < 1 / 3:
        session_id = "crawler"
        user_id = 9
        day = rng.randrange(9)
    base_time = at(rng.choice([0, 0, 1, 5, 15, 30, 60, 90]), days=day)
    edge_case_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        at(days=400),
    ]
    jittered_times = [
        base_time + timedelta(microseconds=jitter) for jitter in (-1, 1, *[0] * 5)
    ] * 6
    return event(
        event_time=rng.choice(edge_case_times + jittered_times),
        event_type=rng.choice(_EVENT_TYPES),
        product_id=rng.choice([1, 1, 1, 2, 3, 61, 130, 190, 2**40, None]),
        category_id=rng.choice(["2000000000000000011", "7", None]),
        category_code=rng.choice(_CATEGORY_CODES),
        brand=rng.choice(_BRANDS),
        price=rng.choice(_PRICES),
        user_id=user_id,
        user_session=session_id,
    )


def _format_timestamp(rng: Random, timestamp: datetime | None) -> str:
    if timestamp is None:
        return rng.choice(
            ["", "pending", "07/04/2025 10:15", "2025-02-30 08:00:00", "2025"]
        )
    naive = timestamp.replace(tzinfo=None)
    non_utc = timestamp.astimezone(timezone(-timedelta(hours=3, minutes=30)))
    return rng.choice(
        [f"{naive} UTC", f"{naive}", f"{naive.isoformat()}Z", f"{non_utc}"]
    )


def _encode_payload(rng: Random, row: dict) -> bytes:
    payload = row | {"event_time": _format_timestamp(rng, row["event_time"])}
    missing_values = [None, math.nan, f" {MISSING_MARKER} "]
    if rng.random() < 0.4:
        payload[rng.choice([*EVENT_COLUMNS, "brand", "category_code"])] = rng.choice(
            missing_values
        )
    if rng.random() < 0.2:
        numeric_field = rng.choice(["product_id", "user_id", "price"])
        payload[numeric_field] = rng.choice([7.0, "7", 2**64, "NaN", [1], {"price": 1}])
    if rng.random() < 0.2:
        del payload[rng.choice(EVENT_COLUMNS)]
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    return json.dumps(payload, sort_keys=rng.random() < 0.5, **json_options).encode()


def _generate_csv_fields(rng: Random, row: dict, header) -> list:
    values = row | {"event_time": _format_timestamp(rng, row["event_time"])}
    fields = [values.get(name.lower(), "web") for name in header]
    if rng.random() < 0.3:
        bad_values = [
            "NA",
            "N/A",
            "null",
            "NULL",
            "None",
            "nan",
            "Null",
            "7.0",
            "2f",
            "1,200.5",
        ]
        fields[rng.randrange(len(fields))] = rng.choice(
            [*bad_values, MISSING_MARKER, 2**63]
        )
    return rng.choice([fields] * 8 + [fields[:-2], [*fields, "spare"]])


def _format_csv_line(rng: Random, fields) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
