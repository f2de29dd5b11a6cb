"""Builders for small test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schema import CSV_LINE_SCHEMA, EVENT_SCHEMA, MESSAGE_SCHEMA
from shoptrail.sources.shop_data import TABLE_SCHEMAS

MONDAY = datetime(2025, 4, 7, tzinfo=UTC)


def at(minutes: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(minutes=minutes, **kwargs)


def event(**overrides) -> dict:
    """Build a default view event with ``overrides`` applied."""
    return {
        "event_time": MONDAY,
        "event_type": "view",
        "product_id": 1,
        "category_id": "2000000000000000011",
        "category_code": "home.lamp",
        "brand": "acme",
        "price": 9.5,
        "user_id": 1,
        "user_session": "s1",
    } | overrides


def payload(**overrides) -> bytes:
    """Build an event and serialize it as a JSON message payload."""
    return json.dumps(event(**overrides), default=datetime.isoformat).encode()


def make_message_rows(
    payloads: Iterable[bytes | None], first_offset: int = 0
) -> list[dict]:
    return [
        {
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": MONDAY,
            "msg_value": value,
        }
        for offset, value in enumerate(payloads, start=first_offset)
    ]


def make_line_rows(files: dict[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, EVENT_SCHEMA)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    return make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)


def make_lines_df(spark: SparkSession, files: dict[str, Sequence[str]]) -> DataFrame:
    return make_df(spark, make_line_rows(files), CSV_LINE_SCHEMA)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all shop tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
