"""JSON encoding and decoding of events, for batch and streaming DataFrames."""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from shoptrail.functions.measures import finite
from shoptrail.functions.times import parse_event_time
from shoptrail.plans.fence import add_optimizer_barrier
from shoptrail.schema import EVENT_COLUMNS, MISSING_MARKER, RAW_EVENT_SCHEMA

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_READ_OPTIONS = {"allowSingleQuotes": "false"}

# Randomly generated so that a payload cannot spoof it.
_SENTINEL = f"s{secrets.token_hex(8)}"


def json_encode(events: DataFrame) -> DataFrame:
    """Encode each raw or stored event as ``msg_value``, a UTF-8 JSON object with all nine fields.

    Missing values and non-finite prices are written as JSON null, so any parser can read them.
    """
    sanitised = events.withColumn("price", finite(F.col("price")))
    payload = F.to_json(F.struct(*EVENT_COLUMNS), _WRITE_OPTIONS)
    return sanitised.select(payload.cast("binary").alias("msg_value"))


def json_decode(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into a raw ``event`` struct; null unless it is one UTF-8 JSON object.

    A field of the wrong type becomes null without affecting the other fields.
    """
    event = F.col("event")
    price = _validate_json_price(event["price"], F.col("msg_value").cast("string"))
    parsed = _with_parsed_payload(messages, "event", RAW_EVENT_SCHEMA)
    return parsed.withColumn("event", event.withField("price", price))


def with_member_names(messages: DataFrame) -> DataFrame:
    """Add ``members``, the distinct keys in ``msg_value``; null unless it is one JSON object."""
    parsed = _with_parsed_payload(
        messages, "members", MapType(StringType(), StringType())
    )
    return parsed.withColumn("members", F.array_distinct(F.map_keys("members")))


def extract_json_text(*path: str) -> Column:
    """Extract a possibly nested field from ``msg_value`` as a string, or null if not found."""
    schema = reduce(
        lambda inner, name: StructType().add(name, inner), reversed(path), StringType()
    )
    parsed = F.from_json(F.col("msg_value").cast("string"), schema, _READ_OPTIONS)
    return F.when(may_contain_any(path[0]), reduce(operator.getitem, path, parsed))


def may_contain_any(*terms: str) -> Column:
    """Check, without parsing, whether ``msg_value`` may contain any of ``terms`` as a JSON string.

    JSON strings can be written literally or with Unicode escapes, so both forms are checked.
    The result is always true unless every term is an ASCII identifier.
    """
    if not all(term.isascii() and term.isidentifier() for term in terms):
        return F.lit(True)
    escape_prefixes = {f"\\u{ord(char):04x}"[:-1] for term in terms for char in term}
    payload = F.col("msg_value").cast("string")
    return reduce(
        operator.or_, map(payload.contains, [*terms, *sorted(escape_prefixes)])
    )


def _with_parsed_payload(
    messages: DataFrame, output_col: str, value_type: DataType
) -> DataFrame:
    """Parse ``msg_value`` into ``output_col``; null unless it is one JSON value of ``value_type``.

    ``from_json`` ignores content after the first value and returns the same row for ``{}`` as for
    malformed input. To detect both cases, the payload is parsed as the first element of an array
    that ends with a sentinel. If the payload closes or reopens the array, or leaves a bracket
    unclosed, the sentinel cannot be the second element.
    """
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"brand":"{_SENTINEL}"}}],"complete":true}}'
    wrapped = F.concat(F.lit(prefix), payload, F.lit(suffix))
    schema = (
        StructType().add(_SENTINEL, ArrayType(value_type)).add("complete", "boolean")
    )
    parsed = add_optimizer_barrier(
        messages.withColumn(output_col, F.from_json(wrapped, schema, _READ_OPTIONS)),
        output_col,
    )
    values = F.col(output_col)[_SENTINEL]
    is_complete = F.col(output_col)["complete"]
    is_valid = is_complete & (F.get(values, 1)["brand"] == _SENTINEL)
    return parsed.withColumn(output_col, F.when(is_valid, F.get(values, 0)))


def _validate_json_price(price: Column, payload: Column) -> Column:
    """Return the price if it is finite or an unquoted NaN, otherwise null.

    The raw payload is checked because Spark also parses the quoted string ``"NaN"`` as NaN.
    """
    is_unquoted_nan = F.from_json(payload, "price string")["price"] == MISSING_MARKER
    return F.when(F.isnan(price), F.when(is_unquoted_nan, price)).otherwise(
        finite(price)
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select("*", f"{column}.*").drop(column)


def with_event_time(raw_events: DataFrame) -> DataFrame:
    """Parse ``event_time`` into a timestamp. Rows with unparseable values are retained."""
    return raw_events.withColumn("event_time", parse_event_time(F.col("event_time")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the nine event columns to every message. No rows are dropped."""
    decoded = json_decode(messages).withColumn("is_object", F.col("event").isNotNull())
    return with_event_time(flatten_struct(decoded, "event"))
