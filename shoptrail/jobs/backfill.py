"""Backfill the event table directly from CSV exports, bypassing the topic.

A ledger side table records the name, line count and content hash of every loaded or merged file.
Ledger entries are written first but take effect only once their load is committed, so an
interrupted run is safe to retry.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import finite, sum_columns
from shoptrail.functions.times import utc_date
from shoptrail.operators.cleaning import events_from_csv
from shoptrail.plans.copies import repeat_rows
from shoptrail.plans.joins import join_lookup
from shoptrail.plans.pruning import build_date_pruning_filter
from shoptrail.plans.scratch import materialize
from shoptrail.schema import EVENT_COLUMNS
from shoptrail.sources.csv_exports import fingerprints
from shoptrail.sources.event_table import EventTable

_FINGERPRINT_COLUMNS = ["line_count", "content_hash"]
_LEDGER_SCHEMA = "file_name string, line_count long, content_hash string, load string"
_BASE_NAME_SQL = "substring_index(file_name, '/', -1) AS base_name"


class ChangedExportError(ValueError):
    """Raised when a file has the same name as a previously loaded file but different content."""


def backfill_exports(lines: DataFrame, event_table: EventTable) -> None:
    """Load new export files, applying the same cleaning as streaming ingestion.

    Files are identified by content fingerprint, regardless of path. If a file has changed since it
    was loaded, nothing is written; use :func:`merge_exports` to append only its new rows.
    """
    loaded_files = _read_loaded_files(event_table)
    incoming_files = materialize(fingerprints(lines))
    if event_table.exists():
        incoming_files = materialize(
            incoming_files.join(loaded_files, _FINGERPRINT_COLUMNS, "left_anti")
        )
        file_names = incoming_files.selectExpr("file_name", _BASE_NAME_SQL)
        if changed_file := file_names.join(
            loaded_files.selectExpr(_BASE_NAME_SQL), "base_name", "left_semi"
        ).first():
            raise ChangedExportError(
                f"{changed_file.file_name} differs from the file loaded before."
            )
        if incoming_files.isEmpty():
            return
        lines = join_lookup(lines, incoming_files, ["file_name"], "left_semi")
    _commit_load(events_from_csv(lines), incoming_files, event_table)


def merge_exports(lines: DataFrame, event_table: EventTable) -> DataFrame:
    """Append the export rows that are missing from the table, and return row counts per date.

    Events have no id and duplicates can be legitimate, so this appends the multiset difference of
    the incoming and existing rows. Only existing rows on the incoming dates are compared.
    """
    incoming_df = materialize(events_from_csv(lines))
    existing_df = event_table.read()
    overlap_df = event_table.read_dated().where(
        build_date_pruning_filter(incoming_df, "event_time", "event_date")
    )
    # Exports cannot represent non-finite prices, so treat stored ones as null when comparing.
    new_df = _skew_safe_except_all(
        incoming_df, overlap_df.withColumn("price", finite(F.col("price")))
    )
    _commit_load(new_df, fingerprints(lines), event_table)
    return _count_rows_per_date(
        stored_rows=existing_df,
        offered_rows=incoming_df,
        added_rows=new_df,
        final_rows=event_table.read(),
    )


def _read_loaded_files(event_table: EventTable) -> DataFrame:
    ledger = event_table.side_table("exports", _LEDGER_SCHEMA)
    if ledger.exists() and not event_table.has_write(
        last_write_name := ledger.last_write_name()
    ):
        return ledger.read().where(F.col("load") != last_write_name)
    return ledger.read()


def _commit_load(df: DataFrame, files: DataFrame, event_table: EventTable) -> None:
    write_name = f"exports-{uuid.uuid4().hex}"
    ledger_entries = _read_loaded_files(event_table).unionByName(
        files.withColumn("load", F.lit(write_name))
    )
    event_table.side_table("exports", _LEDGER_SCHEMA).replace(
        ledger_entries, write_name
    )
    event_table.append(df, write_name)


def _skew_safe_except_all(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute ``incoming_df.exceptAll(existing_df)``, spreading row replication across tasks."""
    surplus_counts = materialize(
        incoming_df.select(*EVENT_COLUMNS, F.lit(1).alias("surplus"))
        .union(existing_df.select(*EVENT_COLUMNS, F.lit(-1)))
        .groupBy(*EVENT_COLUMNS)
        .agg(*sum_columns("surplus"))
        .where(F.col("surplus") > 0)
    )
    return repeat_rows(surplus_counts, "surplus").select(*EVENT_COLUMNS)


def _count_rows_per_date(**tables: DataFrame) -> DataFrame:
    event_date = utc_date("event_time").alias("event_date")
    tagged_dfs = [
        df.select(event_date, F.lit(name).alias("origin"))
        for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("origin") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("event_date").agg(*counts)
