"""Read-only access to a shop dataset, stored as one Parquet file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schema
from shoptrail.sources.event_table import EventTable
from shoptrail.sources.topics import stream_files

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop_events": schema.EVENT_SCHEMA,
    "event_messages": schema.MESSAGE_SCHEMA,
    "event_csv_lines": schema.CSV_LINE_SCHEMA,
    "analyst_statements": schema.STATEMENT_SCHEMA,
    "stored_positions": schema.POSITION_SCHEMA,
}


@dataclass(frozen=True)
class ShopData:
    """Readers for the tables in ``TABLE_SCHEMAS``, each stored at ``<path>/<table>.parquet``."""

    spark: SparkSession
    path: str

    def event_table(self) -> EventTable:
        """Return the cleaned events table."""
        return EventTable(self.spark, self.locate("shop_events"))

    def events(self) -> DataFrame:
        """Read the stored history of cleaned events."""
        table = self.event_table()
        return table.read() if table.is_compacted() else self._read("shop_events")

    def messages(self) -> DataFrame:
        """Read the event topic's messages without decoding them."""
        return self._read("event_messages")

    def csv_lines(self) -> DataFrame:
        """Read the shop's CSV exports, one row per line."""
        return self._read("event_csv_lines")

    def statements(self) -> DataFrame:
        """Read the SQL statements submitted by analysts."""
        return self._read("analyst_statements")

    def positions(self) -> DataFrame:
        """Read the topic partitions and offsets another consumer recorded for its stored events."""
        return self._read("stored_positions")

    def event_stream(self) -> DataFrame:
        """Replay the stored events as a stream."""
        paths = (folder.path for folder in self.event_table().data_folders())
        return self._stream(schema.EVENT_SCHEMA, *paths)

    def message_stream(self) -> DataFrame:
        """Stream the event topic's messages from the beginning."""
        return self._stream(schema.MESSAGE_SCHEMA, self.locate("event_messages"))

    def locate(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.path}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[table_name])
        return reader.parquet(self.locate(table_name), recursiveFileLookup=True)

    def _stream(self, read_schema: StructType, *paths: str) -> DataFrame:
        # The file stream source rejects a path to a single file, but accepts a glob matching it.
        relative_paths = ",".join(path.removeprefix(f"{self.path}/") for path in paths)
        return stream_files(
            self.spark, f"{self.path}/{{{relative_paths}}}", read_schema
        )
