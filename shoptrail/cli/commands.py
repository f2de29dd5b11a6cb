"""Subcommand handlers. Each takes the warehouse and parsed options; docstrings are the CLI help."""

import json
from argparse import Namespace
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail import settings
from shoptrail.cli.live_tables import LIVE_TABLES
from shoptrail.folders import Folder
from shoptrail.jobs.analyst import QueryConsole
from shoptrail.jobs.backfill import ChangedExportError, backfill_exports, merge_exports
from shoptrail.jobs.catalog import catalog_table, upsert_catalog
from shoptrail.jobs.compaction import summarize_date_partitions
from shoptrail.jobs.end_to_end import run_dashboard_pipeline
from shoptrail.jobs.publishing import publish_events
from shoptrail.jobs.refresh import refresh_dashboard, refresh_from_database
from shoptrail.jobs.retention import erase_users, expire_events
from shoptrail.jobs.summary import rebuild_summary, rebuild_summary_in_database
from shoptrail.operators.quality import audit_ingest, validate_csv_files
from shoptrail.operators.sessions import latest_sessions
from shoptrail.queries import named_queries
from shoptrail.schema import (
    EVENT_COLUMNS,
    EVENTS_TABLE,
    SUMMARY_TABLE,
    TRACED_EVENT_SCHEMA,
)
from shoptrail.sources.csv_exports import csv_scan, read_lines, stream_lines
from shoptrail.sources.database import Database, MissingTableError, configured_database
from shoptrail.sources.tables import AppendTable, VersionedTable
from shoptrail.sources.versions import VersionStore
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.ingest import (
    ingest_events,
    ingest_into_database,
    ingest_with_quarantine,
    quarantine_table,
)
from shoptrail.streaming.runner import StreamRunner

_CATALOG_TABLE = "product_catalog"
_VERSIONED_TABLES = (SUMMARY_TABLE, _CATALOG_TABLE, *LIVE_TABLES)


class CommandError(Exception):
    """An error the user can fix, reported without a stack trace."""


def list_queries() -> None:
    """List the named queries."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")


def validate(shop: Warehouse, options: Namespace) -> None:
    """Report data quality issues in CSV exports without loading them."""
    report = validate_csv_files(read_lines(shop.spark, options.exports))
    _output_result(report.orderBy("file_name"), options)


def publish(shop: Warehouse, options: Namespace) -> None:
    """Publish CSV exports to the topic, one message per row."""
    publish_events(csv_scan(shop.spark, options.exports, options.limit), shop.topic())


def ingest(shop: Warehouse, options: Namespace) -> None:
    """Decode and clean the topic's new messages, and append them to the event table."""
    if options.database and options.quarantine:
        raise CommandError("--quarantine is not available with --database.")
    job_name = "ingest_into_database" if options.database else "ingest"
    messages = shop.topic().stream()
    runner = StreamRunner(shop.checkpoint(job_name), options.every)
    if options.database:
        streaming_query = ingest_into_database(messages, _open_database(shop), runner)
    elif options.quarantine:
        quarantine = quarantine_table(shop.spark, shop.locate("quarantine"))
        streaming_query = ingest_with_quarantine(
            messages, shop.event_table(), quarantine, runner
        )
    else:
        streaming_query = ingest_events(messages, shop.event_table(), runner)
    streaming_query.awaitTermination()


def audit(shop: Warehouse, options: Namespace) -> None:
    """Count events not yet ingested or ingested more than once, per topic partition."""
    stored_events = shop.event_table().with_schema(TRACED_EVENT_SCHEMA).read()
    _output_result(
        audit_ingest(shop.topic().read(), stored_events).orderBy("msg_partition"),
        options,
    )


def backfill(shop: Warehouse, options: Namespace) -> None:
    """Load CSV exports directly into the event table. Reruns are idempotent."""
    lines = stream_lines(shop.spark, options.exports)
    if options.merge:
        _output_result(
            merge_exports(lines, shop.event_table()).orderBy("event_date"), options
        )
        return
    try:
        backfill_exports(lines, shop.event_table())
    except ChangedExportError as error:
        raise CommandError(f"{error} Use --merge to add only its new rows.") from error


def summarize(shop: Warehouse, options: Namespace) -> None:
    """Rebuild the session summary from the event table."""
    if options.database:
        database = _open_database(shop, EVENTS_TABLE)
        row_count = rebuild_summary_in_database(database)
        summary = database.read(SUMMARY_TABLE, "session_start")
    else:
        row_count = rebuild_summary(
            _require_table(shop.event_table()).read(), shop.summary_table()
        )
        summary = shop.summary_table().read()
    print(f"The summary has {row_count} rows. The newest are:")
    latest_sessions(summary).show(truncate=False)


def dashboard(shop: Warehouse, options: Namespace) -> None:
    """Report all dashboard metrics from the event table and the latest session summary."""
    if options.database:
        metrics = refresh_from_database(
            _open_database(shop, EVENTS_TABLE, SUMMARY_TABLE)
        )
        _output_result(metrics.orderBy("panel", "place"), options)
        return
    events = _require_table(shop.event_table())
    summary = shop.summary()
    _output_result(
        refresh_dashboard(events, summary).orderBy("panel", "place"), options
    )
    if summary is None:
        raise CommandError(
            f"There is no {SUMMARY_TABLE} yet. Run summarize or live sessions."
        )


def ask(shop: Warehouse, options: Namespace) -> None:
    """Run a single read-only SQL query."""
    console = QueryConsole(shop.spark, partial(_load_views, shop, options))
    args = {name: _parse_json_or_string(text) for name, text in options.arg}
    result = console.answer(
        options.sql, args, run=partial(_output_result, options=options)
    )
    if result.rows is None:
        raise CommandError(result.reason)


def flow(shop: Warehouse, options: Namespace) -> None:
    """Run publish, ingest, summarize and dashboard in order on new CSV exports."""
    metrics = run_dashboard_pipeline(
        stream_lines(shop.spark, options.exports),
        shop.topic(),
        shop.event_table(),
        shop.summary_table(),
        shop.checkpoint("ingest"),
    )
    _output_result(metrics.orderBy("panel", "place"), options)


def catalog(shop: Warehouse, options: Namespace) -> None:
    """Upsert products from the event table into product_catalog."""
    table = catalog_table(shop.spark, shop.locate(_CATALOG_TABLE))
    upsert_catalog(_require_table(shop.event_table()).read(), table)
    _output_result(table.read(), options)


def compact(shop: Warehouse, options: Namespace) -> None:
    """Compact the event table into a few files per day, which all reports then read."""
    events = _require_table(shop.event_table())
    events.compact()
    _output_result(summarize_date_partitions(events).orderBy("event_date"), options)


def expire(shop: Warehouse, options: Namespace) -> None:
    """Delete events older than the cutoff, but keep them in the dashboard totals."""
    _print_superseded_folders(
        expire_events(_require_table(shop.event_table()), options.cutoff)
    )


def erase(shop: Warehouse, options: Namespace) -> None:
    """Erase users from the event table and the rebuilt summary."""
    requests = shop.spark.read.parquet(options.requests)
    result = erase_users(
        requests, _require_table(shop.event_table()), shop.summary_table()
    )
    _print_superseded_folders(result.leftovers)
    if result.leftovers:
        raise CommandError(
            "The erasure is complete only once the listed folders are removed."
        )


def superseded(shop: Warehouse, options: Namespace) -> None:
    """List superseded directories for cleanup. New readers no longer need them."""
    stores = [
        VersionStore(Folder(shop.spark, shop.locate(name)))
        for name in _VERSIONED_TABLES
    ]
    _print_superseded_folders(_require_table(shop.event_table()).retire())
    _print_superseded_folders(
        [folder for store in stores for folder in store.superseded()]
    )


def live(shop: Warehouse, options: Namespace) -> None:
    """Update a live table from the topic."""
    spec = LIVE_TABLES[options.table]
    table = spec.open(shop.spark, shop.locate(options.table))
    runner = StreamRunner(shop.checkpoint(options.table), options.every)
    spec.keep(shop, table, runner).awaitTermination()


def show(shop: Warehouse, options: Namespace) -> None:
    """Read a live table, even while its stream is running."""
    spec = LIVE_TABLES[options.table]
    table = _require_table(spec.open(shop.spark, shop.locate(options.table)))
    _output_result(spec.present(table.read()), options)


def query(shop: Warehouse, options: Namespace) -> None:
    """Run a named query without modifying the warehouse."""
    _output_result(named_queries()[options.name](shop.spark, shop.path), options)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _print_superseded_folders(folders: list[Folder]) -> None:
    for folder in folders:
        print(folder.path)


def _require_table[Table: AppendTable | VersionedTable](table: Table) -> Table:
    """Return the table or raise if missing, so a mistyped warehouse path is not read as empty."""
    if not table.exists():
        raise CommandError(f"Nothing has been written to {table.folder.path} yet.")
    return table


def _load_views(
    shop: Warehouse, options: Namespace, session: SparkSession
) -> dict[str, DataFrame]:
    if not options.database:
        _require_table(shop.event_table())
        return replace(shop, spark=session).views()
    database = replace(_open_database(shop, EVENTS_TABLE, SUMMARY_TABLE), spark=session)
    return {
        EVENTS_TABLE: database.read(EVENTS_TABLE, "event_time").select(*EVENT_COLUMNS),
        SUMMARY_TABLE: database.read(SUMMARY_TABLE, "session_start"),
    }


def _open_database(shop: Warehouse, *required_tables: str) -> Database:
    database = configured_database(shop.spark)
    if database is None:
        raise CommandError(f"--database needs the setting {settings.JDBC_PREFIX}url.")
    try:
        database.require(*required_tables)
    except MissingTableError as error:
        raise CommandError(str(error)) from error
    return database


def _parse_json_or_string(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text
