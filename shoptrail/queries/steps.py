"""Individual pipeline steps from CSV line to dashboard metric, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import buckets, text, times
from shoptrail.operators import cleaning, dashboard, messages, sessions
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.dashboard import (
    BUCKETED_SESSIONS,
    DURATION_HISTOGRAM_SQL,
    SESSION_KPIS_SQL,
)
from shoptrail.schema import EVENT_COLUMNS, MESSAGE_ID_COLUMNS, PURCHASE, SESSION_KEY
from shoptrail.sources.csv_exports import raw_events
from shoptrail.sources.shop_data import ShopData

_WITH_SUMMARY = f"WITH {sql.STORED_EVENTS}, {sql.SUMMARY_CTE}"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV data line into a raw event, keeping its file name and line number."""
    return raw_events(
        ShopData(spark, data_dir).csv_lines(), keep=["file_name", "line_no"]
    )


CSV_SCAN_SQL = (
    f"WITH {sql.EXPORTED_CTES} SELECT file_name, line_no, {sql.COLUMNS} FROM raw_rows"
)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored event to its JSON message payload, returned as a string."""
    payloads = messages.json_encode(ShopData(spark, data_dir).events())
    return payloads.select(F.col("msg_value").cast("string"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each message into a raw event struct, or null if it is not a JSON object."""
    return messages.json_decode(ShopData(spark, data_dir).messages()).select(
        *MESSAGE_ID_COLUMNS, "event"
    )


JSON_DECODE_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT msg_partition, msg_offset, if(is_object, struct_pack({sql.COLUMNS}), NULL) AS event
FROM members
"""


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's raw event struct into top-level columns."""
    return messages.flatten_struct(json_decode(spark, data_dir), "event")


FLATTEN_STRUCT_SQL = f"""
WITH {sql.STREAMED_CTES} SELECT msg_partition, msg_offset, {sql.COLUMNS} FROM members
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw event time string and its parsed timestamp."""
    raw_time = F.col("event_time")
    return flatten_struct(spark, data_dir).select(
        *MESSAGE_ID_COLUMNS,
        raw_time.alias("time_text"),
        times.parse_event_time(raw_time).alias("event_time"),
    )


PARSE_EVENT_TIME_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT msg_partition, msg_offset, event_time AS time_text, {sql.PARSED_TIME} AS event_time
FROM members
"""


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's trimmed category code and brand, as used by the cleaning rule."""
    trimmed_cols = [
        text.trim_text(name).alias(name) for name in cleaning.REQUIRED_COLUMNS
    ]
    return flatten_struct(spark, data_dir).select(*MESSAGE_ID_COLUMNS, *trimmed_cols)


TRIM_TEXT_SQL = f"""
WITH {sql.STREAMED_CTES}
SELECT msg_partition, msg_offset, trim(COLUMNS(['category_code', 'brand']), ' ') FROM members
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into events and drop those missing a category or brand."""
    decoded = messages.decode_messages(ShopData(spark, data_dir).messages())
    return cleaning.drop_missing(decoded).select(*MESSAGE_ID_COLUMNS, *EVENT_COLUMNS)


DROP_MISSING_SQL = f"""
WITH {sql.STREAMED_CTES} SELECT msg_partition, msg_offset, {sql.COLUMNS} FROM streamed
"""


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored events to purchases."""
    return cleaning.filter_event_type(ShopData(spark, data_dir).events(), PURCHASE)


FILTER_EVENT_TYPE_SQL = (
    f"WITH {sql.STORED_EVENTS} SELECT * FROM ev WHERE event_type = 'purchase'"
)


def brand_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct brand spelling with its display label for rankings."""
    brands = ShopData(spark, data_dir).events().select("brand").distinct()
    return brands.withColumn("brand_label", text.brand_label("brand"))


BRAND_LABEL_SQL = (
    f"SELECT DISTINCT brand, {sql.BRAND_LABEL} AS brand_label FROM shop_events"
)


def product_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct (brand, product) pair with its display label for rankings."""
    products = (
        ShopData(spark, data_dir).events().select("brand", "product_id").distinct()
    )
    label = text.product_label(F.col("brand"), F.col("product_id"))
    return products.withColumn("product_label", label)


PRODUCT_LABEL_SQL = """
SELECT DISTINCT brand, product_id, format('{} - {}', brand, product_id) AS product_label
FROM shop_events
"""


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event time for each (session, user) pair."""
    bounds = sessions.session_bounds(ShopData(spark, data_dir).events())
    return bounds.select(*SESSION_KEY, "session_start", "session_end")


SESSION_BOUNDS_SQL = f"""
{_WITH_SUMMARY} SELECT user_session, user_id, session_start, session_end FROM summary
"""


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's event count and cart/purchase flags, aggregated across its users."""
    return sessions.session_activity(ShopData(spark, data_dir).events())


SESSION_ACTIVITY_SQL = f"""
{_WITH_SUMMARY}
SELECT DISTINCT user_session, total_events, has_cart_event, has_purchase_event FROM summary
"""


def session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join session bounds with session activity to build the session summary."""
    events = ShopData(spark, data_dir).events()
    return sessions.session_join(
        sessions.session_bounds(events), sessions.session_activity(events)
    )


SESSION_JOIN_SQL = f"{_WITH_SUMMARY} SELECT * FROM summary"


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in minutes for each (session, user) pair."""
    bounds = sessions.session_bounds(ShopData(spark, data_dir).events())
    return bounds.select(*SESSION_KEY, "session_duration_minutes")


DURATION_MINUTES_SQL = f"""
{_WITH_SUMMARY} SELECT user_session, user_id, session_duration_minutes FROM summary
"""


def duration_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each (session, user) pair to a duration histogram bucket."""
    bucket = buckets.duration_bucket(F.col("session_duration_minutes"))
    return duration_minutes(spark, data_dir).select(
        *SESSION_KEY, bucket.alias("duration_bucket")
    )


DURATION_BUCKET_SQL = f"""
{_WITH_SUMMARY} SELECT user_session, user_id, duration_bucket FROM ({BUCKETED_SESSIONS})
"""


def order_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration histogram sorted in display order."""
    return dashboard.order_buckets(
        dashboard.duration_histogram(duration_minutes(spark, data_dir))
    )


ORDER_BUCKETS_SQL = f"{DURATION_HISTOGRAM_SQL} ORDER BY bucket_order"


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average session duration in minutes."""
    return duration_minutes(spark, data_dir).agg(dashboard.avg_session_duration())


AVG_SESSION_DURATION_SQL = f"SELECT avg_duration_minutes FROM ({SESSION_KPIS_SQL})"


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count. A session shared by two users counts twice."""
    return session_bounds(spark, data_dir).agg(dashboard.session_count())


SESSION_COUNT_SQL = f"SELECT total_sessions FROM ({SESSION_KPIS_SQL})"


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of sessions that include a purchase."""
    totals = sessions.session_totals(ShopData(spark, data_dir).events())
    return dashboard.session_kpis_from_totals(totals).select("conversion_rate")


CONVERSION_RATE_SQL = f"SELECT conversion_rate FROM ({SESSION_KPIS_SQL})"
