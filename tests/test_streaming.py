"""Check that streaming results are unaffected by micro-batch boundaries and crash recovery."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from shoptrail import settings
from shoptrail.cli.live_tables import LIVE_TABLES
from shoptrail.operators.cleaning import events_from_messages
from shoptrail.operators.sketches import approx_daily_visitors
from shoptrail.operators.traffic import is_late, sliding_category_sales
from shoptrail.queries import live
from shoptrail.queries.shared_sql import STORED_AND_STREAMED_EVENTS, SUMMARY_CTE
from shoptrail.schema import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from shoptrail.sources.shop_data import ShopData
from shoptrail.sources.tables import AppendTable
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import metrics
from shoptrail.streaming.runner import StreamRunner
from tests import awkward_shop
from tests.builders import at, make_df, make_messages_df, payload
from tests.comparison import assert_matches_sql, assert_same_rows, connect

DELIVERY_COUNT = 3

LIVE_SQL = {
    "event_kpis": live.LIVE_EVENT_KPIS_SQL,
    "top_brands": live.LIVE_TOP_BRANDS_SQL,
    "top_products": live.LIVE_TOP_PRODUCTS_SQL,
    "event_panels": live.LIVE_METRICS_SQL,
    "sessions": f"WITH {STORED_AND_STREAMED_EVENTS}, {SUMMARY_CTE} SELECT * FROM summary",
    "user_visits": live.LIVE_USER_VISITS_SQL,
    "cart_reminders": live.LIVE_CART_REMINDERS_SQL,
    "unique_events": live.LIVE_DROP_RESENT_MESSAGES_SQL,
    "repaired_events": live.LIVE_REPAIR_EVENTS_SQL,
}


class CrashingRunner(StreamRunner):
    """Runner that fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream, write, mode="append"):
        def write_and_crash(batch_df, name):
            write(batch_df, name)
            raise RuntimeError("staged crash")

        return super().start(stream, write_and_crash, mode)


@pytest.fixture
def shop(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def publish_messages(shop: Warehouse, batch_index: int) -> None:
    """Publish one batch of the edge-case messages to the topic, out of event-time order."""
    messages_df = make_df(
        shop.spark, awkward_shop.messages()[batch_index::DELIVERY_COUNT], MESSAGE_SCHEMA
    )
    AppendTable(shop.spark, shop.locate("event_messages"), MESSAGE_SCHEMA).append(
        messages_df.coalesce(1)
    )


def run_with_interruptions(
    shop: Warehouse, start_query: Callable[[StreamRunner], StreamingQuery]
):
    """Process the first batch, crash on the second, then replay it and process the third."""
    checkpoint = shop.checkpoint("job")
    publish_messages(shop, 0)
    start_query(StreamRunner(checkpoint)).awaitTermination()
    publish_messages(shop, 1)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        start_query(CrashingRunner(checkpoint)).awaitTermination()
    publish_messages(shop, 2)
    start_query(StreamRunner(checkpoint)).awaitTermination()


def run_live_table_with_interruptions(shop: Warehouse, name: str):
    spec, path = LIVE_TABLES[name], shop.locate(name)
    open_table = partial(spec.open, shop.spark, path)
    run_with_interruptions(shop, lambda runner: spec.keep(shop, open_table(), runner))
    return spec.present(open_table().read())


@pytest.mark.parametrize("name", LIVE_SQL)
def test_live_table_matches_reference_sql(spark, shop, awkward_dir, name):
    sql = LIVE_SQL[name]
    shop.event_table().append(ShopData(spark, awkward_dir).events())
    columns = connect(awkward_dir).sql(sql).columns
    assert_matches_sql(
        run_live_table_with_interruptions(shop, name).select(*columns), sql, awkward_dir
    )


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("category_sales", sliding_category_sales),
        ("daily_visitors", approx_daily_visitors),
    ],
)
def test_streaming_aggregate_matches_batch_result(shop, name, report):
    result_df = run_live_table_with_interruptions(shop, name)
    assert_same_rows(result_df, report(events_from_messages(shop.topic().read())))


def test_late_events_are_counted_separately_and_written_exactly_once(
    spark, shop, awkward_dir
):
    counts_df = run_live_table_with_interruptions(shop, "hourly_counts")
    assert_matches_sql(counts_df, live.LIVE_HOURLY_COUNTS_SQL, awkward_dir)
    late_df = events_from_messages(
        shop.topic().read(), ["msg_time", *MESSAGE_ID_COLUMNS]
    ).where(is_late())
    assert_same_rows(
        metrics.open_late_event_table(spark, shop.locate("late_events")).read(), late_df
    )


def test_state_partitions_are_independent_of_shuffle_partitions(spark, shop, configure):
    configure({settings.SHUFFLE_PARTITIONS: "5000", settings.STATE_PARTITIONS: "2"})
    publish_messages(shop, 0)
    spec = LIVE_TABLES["daily_visitors"]
    table = spec.open(spark, shop.locate("visitors"))
    query = spec.keep(shop, table, StreamRunner(shop.checkpoint("visitors")))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get(settings.SHUFFLE_PARTITIONS) == "5000"


@pytest.mark.parametrize("name", ["sessions", "unique_events", "cart_reminders"])
def test_small_batch_does_not_read_existing_data_files(spark, shop, tmp_path, name):
    def process_carts(*user_ids: int) -> StreamingQuery:
        carts = [payload(event_type="cart", user_id=user_id) for user_id in user_ids]
        shop.topic().publish(make_messages_df(spark, carts))
        spec = LIVE_TABLES[name]
        table = spec.open(spark, shop.locate(name))
        runner = StreamRunner(shop.checkpoint(name))
        (query := spec.keep(shop, table, runner)).awaitTermination()
        return query

    process_carts(*range(20_000))
    # Corrupt the existing data files so that the next batch fails if it reads any of them.
    for file in (tmp_path / f"{name}.parquet").rglob("part-*"):
        file.write_bytes(bytes(file.stat().st_size))
    state_operators = process_carts(20_000).lastProgress.stateOperators
    assert {(op.numRowsUpdated, op.numRowsTotal) for op in state_operators} == {
        (1, 20_001)
    }


@contextmanager
def running(shop: Warehouse, name: str) -> Iterator[Callable]:
    """Run a live table's stream and yield a function that publishes payloads and reads the result."""
    spec = LIVE_TABLES[name]
    table = spec.open(shop.spark, shop.locate(name))
    query = spec.keep(
        shop, table, StreamRunner(shop.checkpoint(name), "100 milliseconds")
    )

    def publish_and_read(*payloads: bytes):
        shop.topic().publish(make_messages_df(shop.spark, payloads))
        query.processAllAvailable()
        return spec.present(table.read())

    try:
        yield publish_and_read
    finally:
        query.stop()


def test_late_event_merges_two_visits_in_running_stream(shop):
    with running(shop, "user_visits") as publish_and_read:
        unmerged_df = publish_and_read(
            payload(event_time=at(0)), payload(event_time=at(60))
        )
        assert_same_rows(
            unmerged_df, [(1, at(0), at(0), 1, 0), (1, at(60), at(60), 1, 0)]
        )
        assert_same_rows(
            publish_and_read(payload(event_time=at(30))), [(1, at(0), at(60), 3, 0)]
        )


def test_visits_merge_across_midnight_and_superseded_visit_stays_deleted(shop):
    earlier_visit = (1, at(days=-3), at(days=-3), 1, 0)
    with running(shop, "user_visits") as publish_and_read:
        publish_and_read(payload(event_time=at(days=-3)), payload(event_time=at(20)))
        merged_df = publish_and_read(payload(event_time=at(-10)))
        assert_same_rows(merged_df, [earlier_visit, (1, at(-10), at(20), 2, 0)])
        extended_df = publish_and_read(payload(event_time=at(50)))
        assert_same_rows(extended_df, [earlier_visit, (1, at(-10), at(50), 3, 0)])


def test_purchase_cancels_cart_reminder_regardless_of_arrival_order(shop):
    with running(shop, "cart_reminders") as publish_and_read:
        pending_df = publish_and_read(payload(event_type="cart", event_time=at(10)))
        assert_same_rows(pending_df, [(1, 1, at(10), at(40))])
        assert publish_and_read(
            payload(event_type="purchase", event_time=at(40))
        ).isEmpty()
        late_carts = [
            payload(event_type="cart", event_time=at(minute)) for minute in (9, 35, 41)
        ]
        assert_same_rows(
            publish_and_read(*late_carts).select("cart_time"), [(at(9),), (at(41),)]
        )
