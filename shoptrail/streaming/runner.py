"""Start checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import settings
from shoptrail.folders import Folder
from shoptrail.plans.scratch import new_scratch_path, scratch_scope
from shoptrail.sources.tables import VersionedTable

BatchWriter = Callable[[DataFrame, str], object]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming query, using ``checkpoint`` as its durable checkpoint location.

    With a trigger ``interval``, such as ``"15 seconds"``, the query runs until stopped. Without
    one, it processes all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None
    has_large_state: bool = False

    def with_large_state(self) -> Self:
        """Return a runner for larger-than-memory state, using RocksDB unless a provider is set."""
        return replace(self, has_large_state=True)

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether a query has ever been started with this checkpoint."""
        return (Folder(spark, self.checkpoint) / "metadata").exists()

    def start(
        self, stream: DataFrame, write_fn: BatchWriter, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its name to ``write_fn``.

        A batch replayed after a failure has the same name and rows. Names are otherwise unique
        across batches and queries. Scratch tables are scoped to a single batch.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                write_fn(batch, f"{query_id}-{batch_id:010d}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(write_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        if output_mode == "append" and not self.has_large_state:
            return writer.start()
        defaults = _ROCKSDB_STATE_CONF if self.has_large_state else {}
        return _start_with_state_conf(stream.sparkSession, writer, defaults)

    def maintain(
        self,
        table: VersionedTable,
        stream: DataFrame,
        write_fn: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Like :meth:`start`, but also expire superseded versions of ``table`` after each batch."""

        def write_and_expire(batch: DataFrame, batch_name: str) -> None:
            write_fn(batch, batch_name)
            table.expire()

        return self.start(stream, write_and_expire, output_mode)


def create_temp_runner(spark: SparkSession) -> StreamRunner:
    """Create a runner for a stream that is read once from the beginning and never resumed."""
    return StreamRunner(new_scratch_path(spark, "progress"))


def _start_with_state_conf(
    spark: SparkSession, writer: DataStreamWriter, defaults: dict[str, str]
) -> StreamingQuery:
    """Start the query with state store settings applied, then restore the session config.

    A query retains the settings it starts with and has one state store per shuffle partition.
    """
    original_partitions = spark.conf.get(settings.SHUFFLE_PARTITIONS)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    spark.conf.set(settings.SHUFFLE_PARTITIONS, settings.get_state_partitions(spark))
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        spark.conf.set(settings.SHUFFLE_PARTITIONS, original_partitions)
        for key in unset_keys:
            spark.conf.unset(key)
