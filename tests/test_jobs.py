"""Tests that batch jobs produce the same tables when rerun or run incrementally."""

from collections import Counter

import pytest

from shoptrail.jobs.backfill import ChangedExportError, backfill_exports, merge_exports
from shoptrail.jobs.catalog import catalog_table, upsert_catalog
from shoptrail.operators.cleaning import events_from_csv
from shoptrail.operators.sessions import session_summary
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import summary_table
from tests.builders import at, event, make_events_df, make_lines_df
from tests.comparison import assert_same_rows


@pytest.fixture
def data(spark, awkward_dir) -> ShopData:
    return ShopData(spark, awkward_dir)


def test_backfill_loads_each_file_once(spark, data, tmp_path):
    events = EventTable(spark, str(tmp_path / "events"))
    lines = data.csv_lines()
    for batch in (lines.where("file_name = 'plain.csv'"), lines, lines):
        backfill_exports(batch, events)
    assert_same_rows(events.read(), events_from_csv(lines))
    assert len(list(tmp_path.glob("events/load=*"))) == 2


def test_moved_merged_and_appended_files_are_not_loaded_twice(
    spark, tmp_path, monkeypatch
):
    def make_export(name: str, *brands: str):
        return make_lines_df(
            spark, {name: ["category_code,brand", *(f"x,{b}" for b in brands)]}
        )

    events = EventTable(spark, str(tmp_path / "events"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(events, "append", lambda *_: 1 / 0)
        backfill_exports(make_export("new/a.csv", "one", "one"), events)
    backfill_exports(make_export("new/a.csv", "one", "one"), events)
    backfill_exports(make_export("archive/first.csv", "one", "one"), events)

    appended_export = make_export("archive/a.csv", "one", "one", "two")
    with pytest.raises(ChangedExportError, match="archive/a.csv"):
        backfill_exports(appended_export, events)
    merge_exports(appended_export, events)
    backfill_exports(appended_export, events)
    assert Counter(row.brand for row in events.read().collect()) == Counter(
        one=2, two=1
    )


def test_merge_inserts_only_missing_row_occurrences(spark, tmp_path):
    def make_export(*brands: str):
        return make_lines_df(
            spark, {"a.csv": ["category_code,brand", *(f"x,{b}" for b in brands)]}
        )

    events = EventTable(spark, str(tmp_path / "events"))
    merge_exports(make_export("more", "fewer", "fewer"), events)
    incoming = make_export("more", "more", "more", "fewer", "new")
    assert_same_rows(merge_exports(incoming, events), [(None, 3, 5, 3, 6)])
    assert_same_rows(merge_exports(incoming, events), [(None, 6, 5, 0, 6)])
    assert Counter(row.brand for row in events.read().collect()) == Counter(
        more=3, fewer=2, new=1
    )


def test_late_event_does_not_overwrite_catalog(spark, tmp_path):
    catalog = catalog_table(spark, str(tmp_path))
    for minutes, brand in [(10, "older"), (20, "newest"), (0, "late"), (20, "newest")]:
        upsert_catalog(
            make_events_df(spark, [event(event_time=at(minutes), brand=brand)]), catalog
        )
    assert_same_rows(catalog.read(), [(1, "home.lamp", "newest", 9.5, at(0), at(20))])
