"""Tests for column expressions against hand-computed results."""

import math
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from shoptrail.functions import measures, text, times
from shoptrail.schema import MISSING_MARKER
from tests.builders import at, make_df
from tests.comparison import collect_normalized_rows


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    results = collect_normalized_rows(df.select(column_fn(F.col("x"))))
    return {value: result for value, (result,) in zip(values, results, strict=True)}


def test_brand_label_capitalizes_each_alphanumeric_token(spark):
    labels = {
        "a-data": "A-Data",
        "o'neil x.y": "O'Neil X.Y",
        "3m LG": "3m Lg",
        "ab_cd": "Ab_Cd",
        " éCRU ": " Écru ",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.brand_label, labels) == labels


def test_is_missing_matches_only_null_and_missing_marker(spark):
    missing = dict.fromkeys([None, MISSING_MARKER, f"  {MISSING_MARKER} "], True)
    present = dict.fromkeys(["", " ", "NaN", f"\t{MISSING_MARKER}"], False)
    assert evaluate(spark, text.is_missing, missing | present) == missing | present


def test_category_paths_skip_empty_levels(spark):
    paths = {"a..b": ["", "a", "a.b"], " A": ["", " A"], "...": [""], "": [""]}
    assert evaluate(spark, text.category_paths, paths) == paths


def test_parse_event_time_defaults_to_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    timestamp = datetime(2025, 4, 28, 10)
    valid = {
        "2025-04-28 10:00:00 UTC": timestamp,
        "2025-04-28 10:00:00": timestamp,
        "2025-04-28T10:00:00Z": timestamp,
        "2025-04-28T12:00:00+02:00": timestamp,
        "2025-04-28 10:00:00.000007 UTC": timestamp.replace(microsecond=7),
    }
    invalid = [
        "junk",
        "",
        "2025",
        "10:15",
        "28/04/2025 10:00",
        "2025-02-30 08:00:00",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_event_time, expected) == expected


def test_weeks_start_on_monday_in_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    weeks = {
        at(0): date(2025, 4, 7),
        at(microseconds=-1): date(2025, 3, 31),
        datetime(1969, 12, 28, 23, 59, 59, 999_999, UTC): date(1969, 12, 22),
    }
    assert evaluate(spark, times.utc_week, weeks, "timestamp") == weeks


def test_finite_replaces_nan_and_infinity_with_null(spark):
    numbers = {-1.5: -1.5, math.inf: None, -math.inf: None, math.nan: None, None: None}
    assert evaluate(spark, measures.finite, numbers, "double") == numbers
