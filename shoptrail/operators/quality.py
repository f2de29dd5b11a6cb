"""Read-only data quality checks for exports, messages and stored events."""

import operator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import sum_or_zero, sum_columns, valid_price
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    duration_minutes,
    elapsed,
    parse_event_time,
    utc_date,
    utc_hour,
)
from shoptrail.operators.cleaning import drop_nulls, filter_event_type, is_complete
from shoptrail.operators.messages import decode_messages, with_member_names
from shoptrail.plans.joins import Lookup, join_lookup
from shoptrail.plans.ordering import OrderedGroups, max_before
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART, EVENT_COLUMNS, MESSAGE_ID_COLUMNS, PURCHASE, VIEW
from shoptrail.sources.csv_exports import (
    file_layouts,
    is_data_line,
    is_empty_line,
    read_numbers,
    with_cells,
)


def validate_csv_files(lines: DataFrame) -> DataFrame:
    """Validate each export file's header and count the lines that fail each check.

    A line can fail several checks. Error counts are null if the header is invalid or missing.
    """
    parsed_lines = with_cells(
        join_lookup(lines, file_layouts(lines), ["file_name"], "left")
    )
    number_errors = [
        F.isnotnull(name) & F.isnull(number) for name, number in read_numbers().items()
    ]
    raw_time = F.col("event_time")
    error_conditions = {
        "ragged_lines": F.size("cells") != F.col("width"),
        "bad_time_lines": raw_time.isNotNull() & parse_event_time(raw_time).isNull(),
        "bad_number_lines": reduce(operator.or_, number_errors),
        "dropped_lines": ~is_complete(),
    }
    by_file = parsed_lines.fillna({"header_ok": False}).groupBy(
        "file_name", "header_ok"
    )
    return by_file.agg(
        F.count_if(is_data_line()).alias("data_lines"),
        F.count_if(is_empty_line()).alias("empty_lines"),
        *(
            F.when(F.col("header_ok"), F.count_if(is_data_line() & condition)).alias(
                name
            )
            for name, condition in error_conditions.items()
        ),
    )


def cleaning_loss(messages: DataFrame) -> DataFrame:
    """Report the count and value of events dropped by cleaning, per arrival date and event type."""
    events = filter_event_type(decode_messages(messages), VIEW, CART, PURCHASE)
    is_valid = is_complete()
    return events.groupBy(utc_date("msg_time").alias("msg_date"), "event_type").agg(
        F.count("*").alias("messages"),
        F.count_if(~is_valid).alias("dropped"),
        (F.count_if(~is_valid) / F.count("*")).alias("dropped_share"),
        sum_or_zero(F.when(is_valid, valid_price())).alias("kept_value"),
        sum_or_zero(F.when(~is_valid, valid_price())).alias("dropped_value"),
    )


def message_member_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift: each JSON field's message count and first and last seen times.

    Ingestion ignores undeclared fields, so new or misspelled ones only show up here.
    """
    fields = with_member_names(messages).select(
        "msg_time", F.explode("members").alias("member")
    )
    return fields.groupBy("member").agg(
        F.col("member").isin(*EVENT_COLUMNS).alias("is_declared"),
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )


def audit_ingest(messages: DataFrame, traced_events: DataFrame) -> DataFrame:
    """Check, per topic partition, that each message that passes cleaning is stored exactly once.

    ``missing`` counts valid messages that are not stored; ``surplus`` counts stored rows beyond
    the number expected per message. Rows with no matching message on the topic are ignored.
    """
    expected = decode_messages(messages).select(
        *MESSAGE_ID_COLUMNS, is_complete().cast("int").alias("due")
    )
    stored = drop_nulls(traced_events, *MESSAGE_ID_COLUMNS).select(
        *MESSAGE_ID_COLUMNS, F.lit(1).alias("stored")
    )
    counts_by_message = (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*MESSAGE_ID_COLUMNS)
        .agg(F.max("due").alias("due"), *sum_columns("stored"))
        .where(F.isnotnull("due"))
    )
    count_diff = F.col("stored") - F.col("due")
    return counts_by_message.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("due") == 0).alias("rejected"),
        *sum_columns("stored"),
        F.count_if(count_diff < 0).alias("missing"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus"),
        F.min(F.when(count_diff < 0, F.col("msg_offset"))).alias(
            "first_missing_offset"
        ),
    )


def topic_arrival_lag(
    messages: DataFrame, allowed_lateness: timedelta = HOUR
) -> DataFrame:
    """Report offset gaps, out-of-order events and arrival lag per topic partition.

    Ordering and lag metrics only cover events that pass cleaning and have a timestamp. An event
    is out of order if an earlier offset has a later event time.
    """
    valid_event_time = F.when(is_complete(), F.col("event_time")).alias("event_time")
    arrivals = materialize(
        decode_messages(messages).select(
            "msg_partition", "msg_offset", "msg_time", valid_event_time
        )
    )
    partitions = OrderedGroups.of(arrivals, ["msg_partition"], ["msg_offset"])
    with_latest_time = partitions.scan(latest_time=max_before("event_time")).rows
    lag_seconds = elapsed("event_time", "msg_time", SECOND)
    return with_latest_time.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("event_time") < F.col("latest_time")).alias("out_of_order"),
        F.count_if(lag_seconds > allowed_lateness / SECOND).alias("late_messages"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: row count, null count, exact distinct count and top value frequency.

    Each column is aggregated separately, so a columnar table is still read only once.
    """

    def profile_column(column: str) -> DataFrame:
        occurrences = F.col("occurrences")
        value_counts = df.groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("occurrences")
        )
        return value_counts.agg(
            F.lit(column).alias("column_name"),
            sum_or_zero(occurrences).alias("row_count"),
            sum_or_zero(F.when(F.isnull("value"), occurrences)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.zeroifnull(F.max(F.when(F.isnotnull("value"), occurrences))).alias(
                "top_count"
            ),
        )

    return reduce(DataFrame.union, map(profile_column, df.columns))


def repeated_events_by_hour(events: DataFrame) -> DataFrame:
    """Report hours with duplicate events, e.g. after a replay. Null timestamps form one group."""
    copy_counts = events.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("copies"))
    hourly_stats = copy_counts.groupBy(utc_hour("event_time").alias("hour_start")).agg(
        F.sum("copies").alias("event_count"),
        F.count("*").alias("distinct_events"),
        ((F.sum("copies") - F.count("*")) / F.sum("copies")).alias("surplus_share"),
        F.max("copies").alias("max_copies"),
    )
    return hourly_stats.where(F.col("max_copies") > 1)


def suspect_sessions(
    events: DataFrame, event_count_threshold: int = 200, max_duration: timedelta = DAY
) -> DataFrame:
    """Find session ids that distort metrics: multiple users, or excessive event count or duration.

    Detection only needs min, max and count aggregates. Distinct counts are far more expensive, so
    they are computed only for flagged sessions.
    """
    span_minutes = duration_minutes(F.min("event_time"), F.max("event_time"))
    flags = {
        "is_shared": (F.min("user_id") < F.max("user_id")).eqNullSafe(True),
        "is_huge": F.count("*") >= event_count_threshold,
        "is_endless": F.zeroifnull(span_minutes) > max_duration / MINUTE,
    }
    flagged_sessions = Lookup.of(
        drop_nulls(events, "user_session")
        .groupBy("user_session")
        .agg(
            F.count("*").alias("total_events"),
            span_minutes.alias("span_minutes"),
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .where(reduce(operator.or_, map(F.col, flags)))
    )
    distinct_counts = (
        join_lookup(events, flagged_sessions, ["user_session"], "left_semi")
        .groupBy("user_session")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("product_id").alias("products"),
        )
    )
    return flagged_sessions.rows.join(distinct_counts, "user_session").select(
        "user_session", "total_events", "users", "products", "span_minutes", *flags
    )
