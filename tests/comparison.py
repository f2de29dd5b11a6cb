"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

import math
import sys
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import zip_longest

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.queries import Query
from shoptrail.sources.shop_data import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the shop tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against ``data_dir`` and return all rows."""
    return connect(data_dir).sql(sql).fetchall()


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, if any."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def collect_normalized_rows(
    result: DataFrame | pa.Table | Iterable[tuple],
) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps and NaN as a string so it equals itself."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [_plain(tuple(row)) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both hold the same multiset of rows, comparing floats to nine digits."""
    sorted_rows = (
        sorted(collect_normalized_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip_longest(*sorted_rows):
        assert _are_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the reference SQL output."""
    actual = result.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[us")[0]) for field in table.schema]


def _plain(value):
    match value:
        case datetime(tzinfo=zone) if zone is not None:
            return value.astimezone(UTC).replace(tzinfo=None)
        case float() if math.isnan(value):
            return "not a number"
        case dict():
            return _plain(tuple(value.values()))
        case tuple():
            return tuple(map(_plain, value))
    return value


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _are_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_are_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
