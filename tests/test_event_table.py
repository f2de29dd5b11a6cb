"""Tests for event table compaction, load replay and cleanup of superseded files."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shoptrail.queries.shared_sql import STORED_EVENTS
from shoptrail.sources import event_table
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import summary_table
from tests.builders import at, event, make_events_df, payload
from tests.comparison import assert_same_rows


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "events"))


def read_values_on_disk(folder: Path, column: str) -> set:
    """Return a column's distinct values in all Parquet files under a folder, even superseded ones."""
    tables = (pq.ParquetFile(path).read() for path in folder.rglob("part-*.parquet"))
    return {
        value
        for arrow_table in tables
        for value in arrow_table.to_pydict().get(column, [])
    }


def test_compaction_preserves_rows_and_is_idempotent(spark, table, awkward_dir):
    events = ShopData(spark, awkward_dir).events()
    for _ in range(2):
        table.rewrite(events.repartition(7))
    assert_same_rows(table.read(), events)


def test_compaction_splits_large_date_partition_into_multiple_files(
    spark, configure, table
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    columns = {name: F.lit(value) for name, value in event(product_id=2**40).items()}
    table.rewrite(
        spark.range(20_000).withColumns(columns | {"user_id": F.xxhash64("id")})
    )
    assert len(table.read().inputFiles()) > 1


def test_read_combines_compacted_and_new_loads_and_replay_is_idempotent(spark, table):
    def append_batch(batch_id: int) -> None:
        df = make_events_df(spark, [event(event_time=at(days=batch_id % 2))])
        table.append(
            df.withColumn("msg_offset", F.lit(batch_id)), f"stream-{batch_id:010d}"
        )

    for batch_id in range(7):
        append_batch(batch_id)
        if batch_id % 2:
            table.compact()
            append_batch(batch_id)
    assert_same_rows(table.read_all_columns().select("msg_offset"), zip(range(7)))
    load_dirs = {
        Path(file).parent.name for file in table.read().inputFiles() if "load=" in file
    }
    assert load_dirs == {"load=stream-0000000006"}

    tuesday_events = table.read_dated().where(F.col("event_date") == date(2025, 4, 8))
    plan = tuesday_events._jdf.queryExecution().executedPlan().toString()
    assert (
        tuesday_events.count() == 3
        and "PartitionFilters: [isnotnull(event_date" in plan
    )


def test_repeated_appends_keep_file_count_bounded(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(event_table, "_MAX_LOADS", 3)
    monkeypatch.setattr(event_table, "_READER_GRACE", timedelta(0))
    for user_id in range(13):
        table.append(make_events_df(spark, [event(user_id=user_id)]).coalesce(1))
    assert_same_rows(table.read().select("user_id"), zip(range(13)))
    assert len(list(tmp_path.rglob("*=*/part-*.parquet"))) <= 3


def test_small_compaction_does_not_rewrite_large_segment(spark, table, shop_dir):
    table.rewrite(ShopData(spark, shop_dir).events())
    files_before = set(table.read().inputFiles())
    table.append(make_events_df(spark, [event()]))
    table.compact()
    assert len(set(table.read().inputFiles()) ^ files_before) == 1


def test_retire_deletes_own_superseded_dirs_and_reports_those_of_other_runs(
    spark, table, tmp_path
):
    EventTable(spark, table.folder.path).append(
        make_events_df(spark, [event(user_id=1)]), "foreign"
    )
    table.append(make_events_df(spark, [event(user_id=2)]))
    table.compact()
    table.rewrite(make_events_df(spark, [event(user_id=3)]))
    table.append(make_events_df(spark, [event(user_id=4)]))
    assert [folder.name for folder in table.retire()] == ["load=foreign"]
    assert read_values_on_disk(tmp_path, "user_id") == {1, 3, 4}
    assert_same_rows(table.read().select("user_id"), [(3,), (4,)])
