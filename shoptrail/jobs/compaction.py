"""Partition statistics for inspecting the event table after compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.plans.joins import join_null_safe
from shoptrail.sources.event_table import EventTable


def summarize_date_partitions(event_table: EventTable) -> DataFrame:
    """Return the event, session and file counts and the event time range for each UTC date."""
    events = event_table.read_dated()
    daily_stats = events.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_session").alias("sessions"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    input_files = events.select("event_date", F.input_file_name().alias("file"))
    file_counts = input_files.groupBy("event_date").agg(
        F.count_distinct("file").alias("file_count")
    )
    return join_null_safe(daily_stats, file_counts, ["event_date"], "inner")
