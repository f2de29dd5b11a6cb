"""The cleaned events table, stored as compacted date partitions plus uncompacted loads.

Loads initially land in the table's root folder. Compaction rewrites them into a *segment* with a
few files per UTC date, and subsequent loads go to a new folder. Readers therefore list only the
current segments and loads, whether or not the superseded folders have been deleted.
"""

import re
import time
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.folders import Folder, ManagedFolder
from shoptrail.functions.times import utc_date
from shoptrail.schema import EVENT_SCHEMA
from shoptrail.sources.tables import (
    LOAD_PREFIX,
    AppendTable,
    VersionedTable,
    create_empty_df,
)
from shoptrail.sources.versions import FULL_SNAPSHOT_START, Version, VersionStore

# Writers compact after this many loads and delete superseded data after a grace period for readers.
_MAX_LOADS = 64
_READER_GRACE = timedelta(hours=1)

_UNNAMED = re.compile(r"[0-9a-f]{32}")
_BATCH_NUMBER = re.compile(r"-\d{10}$")


class EventTable(AppendTable):
    """An event table with no primary key, since identical rows can be separate events."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str = EVENT_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema)
        self._segments = VersionStore(self.folder / "_segments")
        self._own_loads: list[ManagedFolder] = []
        self._absorbed_loads: list[tuple[float, ManagedFolder]] = []
        self._side_tables: dict[str, VersionedTable] = {}

    def is_compacted(self) -> bool:
        """Return whether the table has segments and is no longer readable as plain Parquet."""
        return bool(self._segments.all())

    def has_write(self, name: str) -> bool:
        """Return whether a load or rewrite with the given name has been committed."""
        return super().has_write(name) or name in self._absorbed_names()

    def read(self) -> DataFrame:
        """Read a snapshot of all events. Later writes do not affect the returned DataFrame."""
        return (
            self.read_dated().drop("event_date")
            if self.is_compacted()
            else super().read()
        )

    def read_dated(self) -> DataFrame:
        """Read all events with a UTC ``event_date``. Filters on it prune compacted partitions."""
        loads_df = super().read().withColumn("event_date", utc_date("event_time"))
        segment_dfs = (
            self._scan(segment, self.schema) for segment in self._segments.current()
        )
        return reduce(DataFrame.unionByName, segment_dfs, loads_df)

    def read_all_columns(self) -> DataFrame:
        """Read all events with a merged schema, including columns present in only some loads."""
        return self._with_all_columns(self._segments.current())

    def data_folders(self) -> list[Folder]:
        """Return the root folders of the current Parquet files."""
        segment_folders = [
            self._segments.folder_of(segment) / "days"
            for segment in self._segments.current()
        ]
        return [*segment_folders, self._load_folder()]

    def compact(self) -> None:
        """Compact pending loads into a segment. Existing segments are rewritten only if small."""
        if self._load_names():
            load_size = self._load_folder().size()
            to_merge = self._segments.worth_merging(self._segments.current(), load_size)
            self._add_segment(
                self._with_all_columns(to_merge),
                to_merge[0].first if to_merge else None,
            )

    def rewrite(self, rows: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with ``rows`` in compacted form, preserving all their columns."""
        if name is None or not self.has_write(name):
            self._add_segment(rows, FULL_SNAPSHOT_START, name)

    def retire(self) -> list[Folder]:
        """Delete the superseded folders written by this instance and return those that remain."""
        self._expire(grace=timedelta(0))
        current_prefix = f"{self._load_folder().path}/{LOAD_PREFIX}"
        loads_root = self.folder / "_loads"
        parents = [self.folder, *(loads_root / name for name in loads_root.names())]
        loads = [parent / name for parent in parents for name in parent.names()]
        candidates = [
            load for load in loads if not load.path.startswith(current_prefix)
        ]
        return [
            f for f in candidates if f.name.startswith(LOAD_PREFIX)
        ] + self._segments.superseded()

    def side_table(self, name: str, schema: str) -> VersionedTable:
        """Return a small auxiliary table for job metadata, stored alongside the events."""
        path = (self.folder / f"_{name}").path
        return self._side_tables.setdefault(
            name, VersionedTable(self.spark, path, schema)
        )

    def _load_folder(self) -> Folder:
        segments = self._segments.all()
        return (
            self.folder / f"_loads/after-{segments[-1].number}"
            if segments
            else self.folder
        )

    def _add_load(self, rows: DataFrame, name: str) -> ManagedFolder:
        if len(self._load_names()) >= _MAX_LOADS:
            self.compact()
            self._expire(_READER_GRACE)
        self._own_loads.append(super()._add_load(rows, name))
        return self._own_loads[-1]

    def _expire(self, grace: timedelta) -> None:
        self._segments.expire(grace)
        cutoff = time.monotonic() - grace.total_seconds()
        while self._absorbed_loads and self._absorbed_loads[0][0] <= cutoff:
            self._absorbed_loads.pop(0)[1].remove()

    def _load_names(self) -> list[str]:
        names = self._load_folder().names()
        return [
            name.removeprefix(LOAD_PREFIX)
            for name in names
            if name.startswith(LOAD_PREFIX)
        ]

    def _absorbed_names(self) -> list[str]:
        segments = self._segments.all()
        return (
            (self._segments.folder_of(segments[-1]) / "absorbed").names()
            if segments
            else []
        )

    def _scan(self, segment: Version, schema: StructType | None = None) -> DataFrame:
        folder = self._segments.folder_of(segment)
        data_schema = (
            schema or self.spark.read.parquet((folder / "columns").path).schema
        )
        read_schema = StructType([*data_schema]).add("event_date", "date")
        return self.spark.read.schema(read_schema).parquet((folder / "days").path)

    def _with_all_columns(self, segments: Sequence[Version]) -> DataFrame:
        dfs = [self._scan(segment).drop("event_date") for segment in segments]
        if self._load_names():
            options = {"mergeSchema": True, "recursiveFileLookup": True}
            dfs.append(self.spark.read.parquet(self._load_folder().path, **options))
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return reduce(union, dfs, create_empty_df(self.spark, self.schema))

    def _add_segment(
        self, rows: DataFrame, first: int | None, name: str | None = None
    ) -> None:
        """Write ``rows`` as a new segment partitioned by date.

        Rebalancing splits skewed dates across tasks and coalesces small ones into a single task.
        """
        load_names = self._load_names()
        compacted_names = _get_replayable_names(
            [*self._absorbed_names(), *load_names, *filter(None, [name])]
        )
        sorted_df = (
            rows.withColumn("event_date", utc_date("event_time"))
            .hint("rebalance", "event_date")
            .sortWithinPartitions("event_date", "event_time")
        )

        def write_and_verify(path: str) -> None:
            sorted_df.write.partitionBy("event_date").parquet(f"{path}/days")
            create_empty_df(self.spark, rows.schema).write.parquet(f"{path}/columns")
            for write_name in compacted_names:
                Folder(self.spark, f"{path}/absorbed/{write_name}").create()
            written_count = (
                self.spark.read.schema(sorted_df.schema).parquet(f"{path}/days").count()
            )
            if written_count != (read_count := rows.count()):
                raise RuntimeError(
                    f"Compaction read {read_count} events but wrote {written_count}."
                )
            if self._load_names() != load_names:
                raise RuntimeError(
                    "Another writer added events meanwhile. Stop it and try again."
                )

        self._segments.add(write_and_verify, first=first)
        self._absorbed_loads += [(time.monotonic(), load) for load in self._own_loads]
        self._own_loads = []


def _get_replayable_names(names: Sequence[str]) -> list[str]:
    """Return the names of writes that may be retried. A stream replays only its latest batch."""
    explicit_names = sorted(name for name in names if not _UNNAMED.fullmatch(name))
    return list(
        {_BATCH_NUMBER.sub("-", name): name for name in explicit_names}.values()
    )
