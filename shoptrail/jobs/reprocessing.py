"""Rebuild the event table from its raw sources, optionally adding new columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoptrail.operators.cleaning import drop_missing, events_from_messages
from shoptrail.operators.messages import extract_json_text, with_event_time
from shoptrail.schema import (
    CSV_LINE_SCHEMA,
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
)
from shoptrail.sources.csv_exports import raw_events
from shoptrail.sources.event_table import EventTable


@dataclass(frozen=True)
class AddedField:
    """An extra string column and its CSV and JSON mappings. It is null where a source lacks it."""

    name: str
    csv_header: str | None = None
    member_path: Sequence[str] = ()
    """The path of keys to the field in a nested JSON message."""

    def __post_init__(self) -> None:
        if self.name.lower() in (
            *EVENT_COLUMNS,
            *MESSAGE_SCHEMA.names,
            *CSV_LINE_SCHEMA.names,
        ):
            raise ValueError(f"The name {self.name} is taken.")
        if not self.csv_header and not self.member_path:
            raise ValueError(f"No source carries {self.name}.")


def reprocess_events(
    lines: DataFrame,
    messages: DataFrame,
    event_table: EventTable,
    fields: Sequence[AddedField] = (),
) -> None:
    """Overwrite the table's schema and data with cleaned events from both sources, adding ``fields``.

    Added fields are parsed separately from the nine event columns, so they cannot drop or change a
    row. If ingestion will resume afterwards, pass only the messages it has already consumed.
    """
    csv_headers = {field.name: field.csv_header for field in fields if field.csv_header}
    json_columns = {
        field.name: extract_json_text(*field.member_path)
        for field in fields
        if field.member_path
    }
    csv_events = drop_missing(with_event_time(raw_events(lines, added=csv_headers)))
    stream_events = events_from_messages(
        messages.withColumns(json_columns), keep=[*MESSAGE_ID_COLUMNS, *json_columns]
    )
    events = csv_events.unionByName(stream_events, allowMissingColumns=True)
    event_table.rewrite(
        events.select(
            *EVENT_COLUMNS, *(field.name for field in fields), *MESSAGE_ID_COLUMNS
        )
    )
