"""Tests for topic connectors. The Kafka connector is stubbed, so no broker is required."""

import ast
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from shoptrail import settings
from shoptrail.operators.sessions import session_summary
from shoptrail.queries import dashboard
from shoptrail.schema import MESSAGE_SCHEMA
from shoptrail.sources.topics import FolderTopic, KafkaTopic
from tests.builders import (
    at,
    make_messages_df,
    payload,
)


@pytest.fixture(scope="module")
def connector(spark) -> str:
    """Register a stub Kafka source that returns its options on read and logs writes to a file."""

    class Echo(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            yield None, json.dumps(dict(self.options)).encode(), 3, 17, datetime.now(
                UTC
            )

        def write(self, iterator):
            records = [row.asDict() for row in iterator]
            Path(self.options["log"]).write_text(repr((dict(self.options), records)))
            return WriterCommitMessage()

    spark.dataSource.register(Echo)
    return Echo.name()


def test_kafka_reads_from_earliest_offset_with_full_parallelism(spark, connector):
    topic = KafkaTopic(
        spark, "broker:9092", "clicks", {"failOnDataLoss": "false"}, connector
    )
    (message,) = topic.read().collect()
    assert (message.msg_partition, message.msg_offset) == (3, 17)
    assert json.loads(message.msg_value) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "clicks",
        "startingoffsets": "earliest",
        "minpartitions": str(settings.get_shuffle_parallelism(spark)),
        "failondataloss": "false",
    }
    stream = topic.stream()
    assert stream.isStreaming and stream.schema == MESSAGE_SCHEMA


def test_kafka_stream_uses_configured_batch_size(spark, configure, connector):
    configure({settings.MAX_BATCH_BYTES: "30000"})
    stream = KafkaTopic(spark, "broker:9092", connector=connector).stream()
    source = stream._jdf.queryExecution().analyzed().collectLeaves().head()
    assert source.extraOptions()["maxOffsetsPerTrigger"] == "100"


def test_kafka_publishes_unkeyed_records_with_acks_all(spark, connector, tmp_path):
    log_path = tmp_path / "sent"
    topic = KafkaTopic(
        spark, "broker:9092", "clicks", {"log": str(log_path)}, connector
    )
    topic.publish(make_messages_df(spark, [b"one", b"two"]).coalesce(1))
    options, records = ast.literal_eval(log_path.read_text())
    assert records == [{"value": b"one"}, {"value": b"two"}]
    assert (options["topic"], options["kafka.acks"]) == ("clicks", "all")


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(make_messages_df(spark, [b"same"] * 10))
    assert topic.read().select("msg_partition", "msg_offset").distinct().count() == 20
