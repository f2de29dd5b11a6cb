"""End-to-end CLI tests, from CSV files to the dashboard."""

import shutil
from collections.abc import Callable
from itertools import count

import pytest
from shoptrail.cli import main
from shoptrail.queries import named_queries
from tests.comparison import assert_same_rows, collect_normalized_rows

EXPORT_CSV = """\
user_session,user_id,event_time,event_type,product_id,category_id,category_code,brand,price
s1,1,2025-04-07 10:00:00 UTC,view,17,3,home.lamp,a-data,9.5
s1,1,2025-04-07 10:06:00 UTC,purchase,17,3,home.lamp,a-data,9.5
s2,2,2025-04-08 11:00:00 UTC,view,17,3,home.lamp,a-data,9.5
s2,2,2025-04-08 11:01:00 UTC,view,18,3,home.lamp,,4.0
"""

EXPECTED_METRICS = [
    ("events", 1, "views", 2.0),
    ("events", 2, "carts", 0.0),
    ("events", 3, "purchases", 1.0),
    ("sessions", 1, "avg_duration_minutes", 3.0),
    ("sessions", 2, "total_sessions", 2.0),
    ("sessions", 3, "conversion_rate", 50.0),
    ("brands", 1, "A-Data", 1.0),
    ("products", 1, "a-data - 17", 1.0),
    ("durations", 1, "0-1 Mins", 1.0),
    ("durations", 3, "5-15 Mins", 1.0),
]


@pytest.fixture
def export(tmp_path) -> str:
    (tmp_path / "monday.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "*.csv")


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    """Return a helper that runs a command on a temporary warehouse and checks its exit code."""

    def run_command(command: str, *args: str, exit_code: int = 0) -> None:
        assert main([command, str(tmp_path / "shop"), *args]) == exit_code

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path) -> Callable:
    result_ids = count()

    def read_result(*args: str) -> list[tuple]:
        output_path = str(tmp_path / f"result-{next(result_ids)}")
        run(*args, "--output", output_path)
        return collect_normalized_rows(spark.read.parquet(output_path))

    return read_result


def test_flow_command_runs_pipeline_and_creates_queryable_tables(result_of, export):
    assert_same_rows(result_of("flow", export), EXPECTED_METRICS)
    assert result_of("query", "event_kpis") == [(2, 0, 1)]
    assert result_of("query", "live_top_brands") == [(1, "A-Data", 1)]


def test_each_stage_runs_as_separate_command(run, result_of, export, capsys):
    assert [row[1:] for row in result_of("validate", export)] == [
        (True, 4, 0, 0, 0, 0, 1)
    ]
    run("publish", export)
    run("ingest", "--quarantine")
    run("ingest")
    assert [row[1:] for row in result_of("audit")] == [(4, 1, 3, 0, 0, None)]
    run("summarize")
    assert "The summary has 2 rows" in capsys.readouterr().out
    assert_same_rows(result_of("dashboard"), EXPECTED_METRICS)


def test_backfilled_events_can_be_compacted_and_queried(run, result_of, export, capsys):
    run("backfill", export)
    assert sum(added for *_, added, _ in result_of("backfill", export, "--merge")) == 0
    assert sorted(row[1] for row in result_of("compact")) == [1, 2]
    assert [row[:4] for row in result_of("catalog")] == [
        (17, "home.lamp", "a-data", 9.5)
    ]
    sql = (
        "SELECT count(*) AS n FROM events WHERE event_type = :type AND user_id > :user"
    )
    assert result_of("ask", sql, "--arg", "type=view", "--arg", "user=1") == [(1,)]
    run("ask", "DROP VIEW events", exit_code=1)
    assert "Not a single query" in capsys.readouterr().err


def test_live_totals_count_ingested_and_backfilled_events_exactly_once(
    run, result_of, export
):
    run("backfill", export)
    run("publish", export)
    run("ingest")
    run("live", "event_kpis")
    assert result_of("show", "event_kpis") == [(4, 0, 2)]


def test_live_totals_include_events_expired_from_topic(
    run, result_of, export, tmp_path
):
    run("publish", export)
    run("ingest")
    (oldest_batch,) = (tmp_path / "shop/event_messages.parquet").iterdir()
    run("publish", export)
    shutil.rmtree(oldest_batch)
    run("live", "event_kpis")
    assert result_of("show", "event_kpis") == [(4, 0, 2)]


def test_live_sessions_populate_missing_summary_for_dashboard(
    run, result_of, export, capsys
):
    run("backfill", export)
    run("dashboard", exit_code=1)
    assert "no user_session_summary" in capsys.readouterr().err
    run("live", "sessions")
    assert_same_rows(result_of("dashboard"), EXPECTED_METRICS)

    run("summarize")
    run("publish", export)
    run("live", "sessions")
    sql = "SELECT user_session, total_events FROM user_session_summary"
    assert_same_rows(result_of("ask", sql), [("s1", 4), ("s2", 2)])


@pytest.mark.parametrize(
    "command", ["summarize", "dashboard", "compact", "show top_brands"]
)
def test_missing_warehouse_is_reported_and_not_created(run, command, tmp_path, capsys):
    run(*command.split(), exit_code=1)
    assert "Nothing has been written" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(named_queries())
