"""Data quality reports for CSV exports, messages and stored events."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import quality
from shoptrail.queries import shared_sql as sql
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.shop_data import ShopData


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation errors per CSV export file for review before loading."""
    return quality.validate_csv_files(ShopData(spark, data_dir).csv_lines())


VALIDATE_CSV_FILES_SQL = f"""
WITH {sql.EXPORTED_CTES},
files AS (
    SELECT file_name,
        coalesce(
            list_sort(list_filter(header, lambda name: name IN {EVENT_COLUMNS}))
                = {sorted(EVENT_COLUMNS)},
            false
        ) AS header_ok,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
        count(*) FILTER (line_no > 1 AND line_text = '') AS empty_lines
    FROM event_csv_lines LEFT JOIN headers USING (file_name) GROUP BY ALL
),
parsed AS (SELECT *, {sql.PARSED_TIME} AS time, {sql.IS_COMPLETE} AS is_complete FROM raw_rows),
faults AS (
    SELECT file_name,
        count(*) FILTER (t.is_ragged) AS ragged_lines,
        count(*) FILTER (t.event_time IS NOT NULL AND p.time IS NULL) AS bad_time_lines,
        count(*) FILTER (
            t.product_id IS NOT NULL AND p.product_id IS NULL
            OR t.user_id IS NOT NULL AND p.user_id IS NULL
            OR t.price IS NOT NULL AND p.price IS NULL
        ) AS bad_number_lines,
        count(*) FILTER (NOT p.is_complete) AS dropped_lines
    FROM cell_texts t JOIN parsed p USING (file_name, line_no) GROUP BY ALL
)
SELECT files.*, if(header_ok, coalesce(COLUMNS(faults.* EXCLUDE (file_name)), 0), NULL)
FROM files LEFT JOIN faults ON files.file_name = faults.file_name
"""


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and value of events that cleaning excludes from the dashboard."""
    return quality.cleaning_loss(ShopData(spark, data_dir).messages())


CLEANING_LOSS_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT msg_time::DATE AS msg_date, event_type, count(*) AS messages,
    count(*) FILTER (NOT {sql.IS_COMPLETE}) AS dropped, dropped / messages AS dropped_share,
    coalesce(sum({sql.VALID_PRICE}) FILTER ({sql.IS_COMPLETE}), 0) AS kept_value,
    coalesce(sum({sql.VALID_PRICE}) FILTER (NOT {sql.IS_COMPLETE}), 0) AS dropped_value
FROM decoded WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY msg_date, event_type
"""


def message_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared and undeclared JSON fields in messages to detect schema drift early."""
    return quality.message_member_drift(ShopData(spark, data_dir).messages())


MESSAGE_MEMBER_DRIFT_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT member, member IN {EVENT_COLUMNS} AS is_declared, count(*) AS messages,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT msg_time, unnest(list_distinct(json_keys(doc))) AS member FROM documents)
GROUP BY member
"""


def topic_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order events and lag per partition to help size watermarks."""
    return quality.topic_arrival_lag(ShopData(spark, data_dir).messages())


TOPIC_ARRIVAL_LAG_SQL = f"""
WITH {sql.STREAMED_CTES},
arrivals AS (
    SELECT msg_partition, msg_offset, (epoch_us(msg_time) - epoch_us(event_time)) / 1e6 AS lag,
        event_time < max(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
            AS is_overtaken
    FROM streamed
)
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (is_overtaken) AS out_of_order, count(*) FILTER (lag > 3600) AS late_messages,
    max(lag) AS max_lag_seconds
FROM event_messages LEFT JOIN arrivals USING (msg_partition, msg_offset) GROUP BY msg_partition
"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and skew of each column in the event table."""
    return quality.column_profile(ShopData(spark, data_dir).events())


EVENT_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(DISTINCT {name}) AS distinct_count, coalesce(max(equal_rows), 0) AS top_count
FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS equal_rows FROM shop_events)
""" for name in EVENT_COLUMNS)


def repeated_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with duplicate stored events, which suggest that the topic was replayed."""
    return quality.repeated_events_by_hour(ShopData(spark, data_dir).events())


REPEATED_EVENTS_BY_HOUR_SQL = f"""
WITH {sql.STORED_EVENTS}
SELECT date_trunc('hour', event_time) AS hour_start, sum(copies)::BIGINT AS event_count,
    count(*) AS distinct_events, (event_count - distinct_events) / event_count AS surplus_share,
    max(copies) AS max_copies
FROM (SELECT *, count(*) AS copies FROM ev GROUP BY ALL)
GROUP BY hour_start HAVING max_copies > 1
"""


def suspect_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs with multiple users, at least 200 events, or a duration over 24 hours."""
    return quality.suspect_sessions(ShopData(spark, data_dir).events())


SUSPECT_SESSIONS_SQL = """
SELECT user_session, count(*) AS total_events, count(DISTINCT user_id) AS users,
    count(DISTINCT product_id) AS products,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 6e7 AS span_minutes,
    users > 1 AS is_shared, total_events >= 200 AS is_huge,
    coalesce(span_minutes > 1440, false) AS is_endless
FROM shop_events WHERE user_session IS NOT NULL
GROUP BY user_session HAVING is_shared OR is_huge OR is_endless
"""
