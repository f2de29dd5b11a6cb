"""Settings read from the Spark session config, so they can be overridden with ``--conf``."""

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_SPLIT_ROWS = "spark.shoptrail.minSliceRows"
MAX_BROADCAST_BYTES = "spark.shoptrail.maxBroadcastBytes"
MAX_BATCH_BYTES = "spark.shoptrail.maxBatchBytes"
STATE_PARTITIONS = "spark.shoptrail.statePartitions"
JDBC_PREFIX = "spark.shoptrail.jdbc."
TOPIC_PREFIX = "spark.shoptrail.topic."

_MEBIBYTE = 1 << 20


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the minimum row count for splitting a group; smaller groups fit easily in one task."""
    return _get_int_conf(spark, MIN_SPLIT_ROWS, 50_000)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return _get_int_conf(spark, MAX_BROADCAST_BYTES, 32 * _MEBIBYTE)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, so large backlogs are read incrementally."""
    return _get_int_conf(
        spark, MAX_BATCH_BYTES, 128 * _MEBIBYTE * get_shuffle_parallelism(spark)
    )


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new streaming aggregation.

    Each state store commits on every micro-batch, even when idle.
    """
    parallelism = max(spark.sparkContext.defaultParallelism, 16)
    return _get_int_conf(
        spark,
        STATE_PARTITIONS,
        min(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))),
    )


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC connection options, if configured: ``url``, ``user``, ``password``, etc."""
    return _get_options_with_prefix(spark, JDBC_PREFIX)


def get_topic_options(spark: SparkSession) -> dict[str, str]:
    """Return the Kafka topic config, if set: ``servers``, ``name`` and any connector options."""
    return _get_options_with_prefix(spark, TOPIC_PREFIX)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that a shuffle can distribute rows across."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, e.g. with master ``local[8]``."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_int_conf(spark: SparkSession, key: str, default: int) -> int:
    return int(spark.conf.get(key, str(default)))


def _get_options_with_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    options = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in options
        if key.startswith(prefix)
    }
