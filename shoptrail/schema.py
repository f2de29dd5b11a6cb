"""Schemas and constants shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# SQL names of the two main tables, used for both views and database tables.
EVENTS_TABLE = "events"
SUMMARY_TABLE = "user_session_summary"

# Event types recognized by reports. Other types are still stored and included in event counts.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"

# Some producers serialize a missing value as an unquoted NaN. In a string field, that token
# decodes to this five-character string, quotes included.
MISSING_MARKER = '"NaN"'

# Sentinel values the shop sends when the session ID is missing.
MISSING_SESSION_IDS = ("", MISSING_MARKER)

# Multiple users can share a session ID, so the composite key tracks each user separately.
SESSION_KEY = ("user_session", "user_id")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


EVENT_SCHEMA = _build_schema(
    event_time=TimestampType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=StringType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

# A raw event from a CSV export or message, where event_time is still an unparsed string.
RAW_EVENT_SCHEMA = StructType(
    [StructField("event_time", StringType()), *EVENT_SCHEMA.fields[1:]]
)

MESSAGE_SCHEMA = _build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_value=BinaryType(),
)

# Ingested events are stored with the topic partition and offset of their source message.
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
TRACED_EVENT_SCHEMA = StructType(
    [*(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_COLUMNS), *EVENT_SCHEMA]
)

# The source partition and offset that a consumer recorded for each row of its event table.
POSITION_SCHEMA = _build_schema(
    row_id=LongType(), msg_partition=LongType(), msg_offset=LongType()
)

CSV_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

STATEMENT_SCHEMA = _build_schema(statement_id=LongType(), sql_text=StringType())

SUMMARY_SCHEMA = _build_schema(
    user_session=StringType(),
    user_id=LongType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    session_duration_minutes=DoubleType(),
    total_events=LongType(),
    has_cart_event=BooleanType(),
    has_purchase_event=BooleanType(),
)
SUMMARY_COLUMNS = tuple(SUMMARY_SCHEMA.names)
