"""Tests for ad-hoc SQL queries. The malicious statements are synthetic."""

from contextlib import suppress

import duckdb
import pytest
from duckdb import StatementType

from shoptrail.jobs.analyst import QueryConsole
from shoptrail.queries.analyst import run_analyst_statements
from shoptrail.queries.sessions import SESSION_SUMMARY_SQL
from tests.builders import event, make_events_df
from tests.comparison import assert_same_rows, connect, collect_normalized_rows


@pytest.fixture(scope="module")
def console(spark) -> QueryConsole:
    rows = [event(), event(), event(brand="x'; DROP VIEW events; --")]
    return QueryConsole(
        spark, lambda session: {"events": make_events_df(session, rows)}
    )


@pytest.mark.parametrize(
    ("sql", "row_count"),
    [
        ("select brand, brand from events;", 3),
        ("/* drop */ SELECT 'delete; update' FROM events -- insert", 3),
        ("-- first\nWITH b AS (SELECT DISTINCT brand FROM events) SELECT * FROM b", 2),
        ("(SELECT brand FROM events) EXCEPT (SELECT 'acme')", 1),
        ("SELECT NULL, map(1, 2), max(event_time) - min(event_time) FROM events", 1),
        ("SELECT * FROM events WHERE price < 0", 0),
    ],
)
def test_executes_single_read_only_query(console, sql, row_count):
    result = console.answer(sql)
    assert (result.reason, result.row_count) == (None, row_count)
    assert len(result.rows.collect()) == row_count


@pytest.mark.parametrize(
    "sql",
    [
        None,
        " \n",
        "Which lamps sold best?",
        "RESET",
        "DROP VIEW events",
        "/* SELECT */ CREATE OR REPLACE TEMPORARY VIEW events AS SELECT 1",
        "WITH p AS (SELECT * FROM events) INSERT INTO events SELECT * FROM p",
        "SET spark.sql.runSQLOnFiles = true",
        "SELECT 1; DROP VIEW events",
        "BEGIN DROP VIEW events; END",
        "EXECUTE IMMEDIATE 'DROP VIEW events'",
        "SELECT unknown FROM events",
        "SELECT raise_error(brand) FROM events",
        "SELECT TRANSFORM (brand) USING 'cat' FROM events",
        "SELECT (SELECT java_method('java.lang.System', 'getProperty', 'user.name'))",
    ],
)
def test_rejects_invalid_or_unsafe_sql_without_side_effects(console, sql):
    result = console.answer(sql)
    assert result.rows is None and result.reason
    assert console.query("TABLE events").count() == 3


def test_only_allowlisted_views_are_readable(spark, console, awkward_dir):
    spark.range(1).createOrReplaceTempView("private")
    spark.range(1).createOrReplaceGlobalTempView("shared")
    for source in (
        "private",
        "global_temp.shared",
        f"parquet.`{awkward_dir}/shop_events.parquet`",
    ):
        assert console.answer(f"SELECT * FROM {source}").rows is None


def test_bound_parameters_prevent_sql_injection(console):
    sql = "SELECT count(*) FROM events WHERE brand = :brand"
    assert collect_normalized_rows(
        console.query(sql, {"brand": "x'; DROP VIEW events; --"})
    ) == [(1,)]
    assert collect_normalized_rows(console.query(sql, {"brand": "' OR '' = '"})) == [
        (0,)
    ]


def test_result_shapes_match_duckdb(spark, shop_dir):
    connection = connect(shop_dir)
    connection.execute("CREATE VIEW events AS FROM shop_events")
    connection.execute(f"CREATE VIEW user_session_summary AS {SESSION_SUMMARY_SQL}")

    def get_expected_outcome(sql: str | None) -> tuple:
        with suppress(duckdb.Error):
            if [s.type for s in duckdb.extract_statements(sql or "")] == [
                StatementType.SELECT
            ]:
                return True, *connection.sql(sql).shape
        return False, None, None

    statements = connection.sql(
        "SELECT statement_id, sql_text FROM analyst_statements"
    ).fetchall()
    report = run_analyst_statements(spark, shop_dir)
    assert_same_rows(
        report.drop("reason"),
        [(key, *get_expected_outcome(sql)) for key, sql in statements],
    )
    assert report.where("answered = (reason IS NOT NULL)").isEmpty()
