"""The event topic, backed by Kafka or by a folder when no broker is available.

Both implementations return messages with ``MESSAGE_SCHEMA``, so jobs can use either one.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import settings
from shoptrail.schema import MESSAGE_SCHEMA
from shoptrail.sources.tables import AppendTable

DEFAULT_TOPIC_NAME = "shop_events"

_TYPICAL_MESSAGE_BYTES = 300

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """A log of unkeyed messages."""

    def publish(self, payloads: DataFrame) -> None:
        """Publish each ``msg_value`` as one message, blocking until all are delivered."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package.

    A topic has far fewer partitions than a cluster has cores, so reads are split into offset
    ranges for parallelism. ``options`` are passed to the connector and override the defaults; use
    them for ``kafka.*`` security settings or to change ``startingOffsets`` from earliest.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC_NAME
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, payloads: DataFrame) -> None:
        """Publish the payloads with at-least-once delivery: retried tasks resend their messages."""
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        values = payloads.select(F.col("msg_value").alias("value"))
        values.write.save(format=self.connector, mode="append", **options)

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        options = self._read_options()
        return self._as_messages(self.spark.read.load(format=self.connector, **options))

    def stream(self) -> DataFrame:
        """Stream bounded micro-batches from the checkpoint, or initially from the earliest offsets."""
        batch_size = max(
            settings.get_max_batch_bytes(self.spark) // _TYPICAL_MESSAGE_BYTES, 1
        )
        options = self._read_options(maxOffsetsPerTrigger=str(batch_size))
        return self._as_messages(
            self.spark.readStream.load(format=self.connector, **options)
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _read_options(self, **extra_options: str) -> dict[str, str]:
        min_partitions = str(settings.get_shuffle_parallelism(self.spark))
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": min_partitions,
        }
        return self._options(defaults | extra_options)

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").alias("msg_value"),
        )


class FolderTopic:
    """A topic backed by a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._log = AppendTable(spark, path, MESSAGE_SCHEMA)

    def publish(self, payloads: DataFrame) -> None:
        """Append the payloads atomically, with one topic partition per task and increasing offsets."""
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        self._log.append(
            payloads.select(
                F.spark_partition_id().cast("long").alias("msg_partition"),
                (row_index + self._next_offset()).alias("msg_offset"),
                F.current_timestamp().alias("msg_time"),
                "msg_value",
            )
        )

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log.read()

    def stream(self) -> DataFrame:
        """Stream all messages from the beginning, including those published later."""
        folder = self._log.folder
        folder.create()
        return stream_files(folder.spark, folder.path, MESSAGE_SCHEMA)

    def _next_offset(self) -> int:
        if not self._log.exists():
            return 0
        return self.read().agg(F.max("msg_offset") + 1).first()[0] or 0


def get_configured_topic(spark: SparkSession) -> KafkaTopic | None:
    """Return the Kafka topic configured by the ``spark.shoptrail.topic.*`` settings, if any."""
    options = settings.get_topic_options(spark)
    servers = options.pop("servers", None)
    name = options.pop("name", DEFAULT_TOPIC_NAME)
    return KafkaTopic(spark, servers, name, options) if servers else None


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files under a folder or glob pattern, oldest first, in bounded batches."""
    reader = spark.readStream.option(
        "maxBytesPerTrigger", settings.get_max_batch_bytes(spark)
    )
    return reader.schema(schema).parquet(path, recursiveFileLookup=True)
