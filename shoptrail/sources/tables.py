"""Parquet tables with atomic writes that are safe to retry after a failure.

Readers never see a partial write, and named writes are idempotent.
Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.folders import Folder, ManagedFolder
from shoptrail.plans.joins import join_lookup, join_null_safe
from shoptrail.plans.scratch import materialize
from shoptrail.schema import SESSION_KEY, SUMMARY_SCHEMA
from shoptrail.sources.versions import (
    FULL_SNAPSHOT_START,
    Version,
    VersionStore,
    commit,
    resolve_write_name,
)

LOAD_PREFIX = "load="

# Compact small change sets once this many accumulate. The full snapshot is rewritten based only on
# the total size of the change sets relative to it, not on their count.
_SMALL_CHANGE_SETS = 16
_MAX_CHANGED_SHARE = 0.25


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class _Table:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema


class AppendTable(_Table):
    """An append-only table of named loads, readable by any Parquet reader.

    A load may contain columns outside the schema; use :meth:`with_schema` to read them.
    """

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return self.folder.exists()

    def has_write(self, name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return (self._load_folder() / f"{LOAD_PREFIX}{name}").exists()

    def read(self) -> DataFrame:
        """Read all committed loads. Later loads do not affect the returned DataFrame."""
        load_folder = self._load_folder()
        if not load_folder.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            load_folder.path, recursiveFileLookup=True
        )

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append ``rows``, unless a load with this name has already been committed."""
        if not self.has_write(name := resolve_write_name(name)):
            self._add_load(rows, name)

    def with_schema(self, schema: StructType | str) -> Self:
        """Return this table with a different read schema. Columns missing from a load are null."""
        return type(self)(self.spark, self.folder.path, schema)

    def _load_folder(self) -> Folder:
        return self.folder

    def _add_load(self, rows: DataFrame, name: str) -> ManagedFolder:
        return commit(self._load_folder(), f"{LOAD_PREFIX}{name}", rows.write.parquet)


class VersionedTable(_Table):
    """A table whose writes replace both schema and data, each in a new numbered folder.

    ``schema`` applies until the first write. Queries reading an earlier version are unaffected.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._versions = VersionStore(self.folder)
        self._schema_source: Version | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one version."""
        return bool(self._versions.all())

    def has_write(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return any(version.name == name for version in self._versions.all())

    def last_write_name(self) -> str:
        """Return the name of the latest write. The table must exist."""
        return self._versions.all()[-1].name

    def last_write_time(self) -> int:
        """Return the time of the latest write in epoch milliseconds. The table must exist."""
        return self._versions.folder_of(self._versions.all()[-1]).modified()

    def read(self) -> DataFrame:
        """Read the current rows, if any. Later writes do not affect the returned DataFrame."""
        current = self._versions.current()
        if current and current[0] != self._schema_source:
            self.schema = self.spark.read.parquet(
                self._versions.folder_of(current[0]).path
            ).schema
            self._schema_source = current[0]
        return self._scan(current, self.schema)

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with ``rows``, unless a write with this name has been committed."""
        if name is None or not self.has_write(name):
            self._schema_source = self._versions.add(
                rows.write.parquet, name, first=FULL_SNAPSHOT_START
            )
            self.schema = rows.schema.toNullable()

    def expire(self, grace: timedelta = timedelta(hours=1)) -> None:
        """Delete versions written by this instance that were superseded at least ``grace`` ago.

        Their write names are no longer deduplicated. This is safe for a stream, which only replays
        its last batch. Versions written by other runs are retained.
        """
        self._versions.expire(grace)

    def retire(self) -> list[Folder]:
        """Delete this instance's superseded versions and return the remaining superseded folders."""
        self.expire(grace=timedelta(0))
        return self._versions.superseded()

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        paths = (self._versions.folder_of(version).path for version in versions)
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(VersionedTable):
    """A versioned, merge-on-read table that supports upserts with null-safe key matching.

    An upsert writes only the changed rows, which readers apply to the latest full snapshot. Once
    the changes grow large, they are compacted into a snapshot range-partitioned by ``cluster_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        cluster_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Read the current rows, if any. Later writes do not affect the returned DataFrame."""
        current = self._versions.current()
        snapshot = self._scan(current[:1], self.schema)
        if len(current) <= 1:
            return snapshot
        changes = self._scan(current[1:], self._change_schema)
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(self._latest(changes))

    def read_matching(self, keys: DataFrame, within: Column | None = None) -> DataFrame:
        """Read the current rows matching ``keys``, which contains some or all of the key columns.

        Rows are filtered before changes are applied, so only matches are shuffled. ``within``
        prunes the scan; once true for a key, it must be true for all later writes of that key.
        """
        current = self._versions.current()
        if not current:
            return create_empty_df(self.spark, self.schema)
        row_versions = self._scan(current, self._change_schema)
        if within is not None:
            row_versions = row_versions.where(within)
        matched = join_lookup(
            row_versions, keys.distinct(), keys.columns, "left_semi", null_safe=True
        )
        return (
            self._latest(matched)
            if len(current) > 1
            else matched.select(*self.schema.names)
        )

    def replace(self, rows: DataFrame, name: str | None = None) -> None:
        """Overwrite the table with ``rows``. Columns cannot change because upserts rely on them."""
        if sorted(rows.columns) != sorted(self.schema.names):
            raise ValueError(
                f"The table has the columns {self.schema.names}, not {rows.columns}."
            )
        super().replace(rows.select(*self.schema.names), name)

    def upsert(
        self,
        rows: DataFrame,
        name: str | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key), deleting those that match ``delete_where``.

        This is a no-op if a write with this name has already been committed.
        """
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        current = self._versions.current()
        if not current:
            self.replace(rows.where(~is_deleted).select(*self.schema.names), name)
        elif name is None or not self.has_write(name):
            change_no = F.lit(current[-1].number).alias("change_no")
            changes = rows.select(
                *self.schema.names, is_deleted.alias("is_deleted"), change_no
            )
            self._versions.add(changes.write.parquet, name)
            self._tidy(*self._versions.current())

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        name: str | None = None,
    ) -> None:
        """Merge ``rows`` (one per key) with matching stored rows using ``combine``, then upsert."""
        if self.exists():
            rows = materialize(rows)
            rows = combine(
                self.read_matching(rows.select(*self.keys)).unionByName(rows)
            )
        self.upsert(rows, name)

    @property
    def _change_schema(self) -> StructType:
        return (
            StructType([*self.schema])
            .add("is_deleted", "boolean")
            .add("change_no", "integer")
        )

    def _tidy(self, snapshot: Version, *change_sets: Version) -> None:
        """Compact right after a write, if needed, so the triggering batch bears the cost."""

        def get_total_size(*versions: Version) -> int:
            return sum(self._versions.folder_of(version).size() for version in versions)

        uncompacted = [
            version for version in change_sets if version.first == version.number
        ]
        if get_total_size(*change_sets) > _MAX_CHANGED_SHARE * get_total_size(snapshot):
            df = self.read()
            if self._cluster_by:
                df = df.repartitionByRange(self._cluster_by, *self.keys)
            self.replace(df)
        elif len(uncompacted) >= _SMALL_CHANGE_SETS:
            to_compact = (
                self._versions.worth_merging(
                    change_sets[: -len(uncompacted)], get_total_size(*uncompacted)
                )
                + uncompacted
            )
            latest_changes = self._newest(self._scan(to_compact, self._change_schema))
            self._versions.add(latest_changes.write.parquet, first=to_compact[0].first)

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        """Return the latest row per key, including tombstones. Snapshot rows have no ``change_no``."""
        newest_first = Window.partitionBy(*self.keys).orderBy(
            F.desc_nulls_last("change_no")
        )
        ranked = row_versions.withColumn("age", F.row_number().over(newest_first))
        return ranked.where("age = 1").drop("age")

    def _latest(self, row_versions: DataFrame) -> DataFrame:
        return (
            self._newest(row_versions)
            .where("is_deleted IS NOT TRUE")
            .select(*self.schema.names)
        )


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the session summary table, which has one row per session and user."""
    return KeyedTable(spark, path, SUMMARY_SCHEMA, SESSION_KEY)


def session_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the live summary table of historical and streamed totals per session and user."""
    schema = """
        user_session string, user_id long, session_start timestamp, session_end timestamp,
        total_events long, has_cart_event boolean, has_purchase_event boolean, is_history boolean
    """
    return KeyedTable(spark, path, schema, [*SESSION_KEY, "is_history"])
