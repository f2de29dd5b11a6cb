"""SparkSession factories and recommended configuration.

Results do not depend on these options: the library also works with an externally created session,
in any time zone and with ANSI mode on or off.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default INT96 type has no statistics, so timestamp filters cannot prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds of overhead per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_OPTIONS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=8 -XX:MetaspaceSize=256m"
    ),
    "spark.ui.showConsoleProgress": "false",
    # Local files are cheap to open, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # On a local filesystem, the default manager spawns a subprocess for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def create_session(
    app_name: str = "shoptrail", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options; ``spark-submit`` sets the master."""
    merged_options = {**RECOMMENDED_OPTIONS, **(options or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_options).getOrCreate()
    )


def create_local_session(
    cores: int, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    sizing_options = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_session(
        options={**LOCAL_OPTIONS, **sizing_options, **(options or {})}
    )
