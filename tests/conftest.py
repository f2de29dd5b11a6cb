import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from shoptrail import settings
from shoptrail.session import create_local_session
from tests import awkward_shop
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        settings.CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    session = create_local_session(cores=4, options=options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure) -> None:
    """Force the large-input code paths (group splitting, shuffle joins) on small inputs."""
    configure({settings.MIN_SPLIT_ROWS: "5", settings.MAX_BROADCAST_BYTES: "0"})


@pytest.fixture(scope="session")
def shop_dir() -> str:
    """Data directory with eight weeks of shop clickstream data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Data directory with a small dataset in which nearly every row is an edge case."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"),
        shop_events=awkward_shop.stored_events(),
        event_messages=awkward_shop.messages(),
        event_csv_lines=awkward_shop.csv_lines(),
    )


@pytest.fixture(params=["shop", "awkward"])
def any_dir(request) -> str:
    """Parametrize over the regular dataset and the edge-case one, the latter with ``at_scale``."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
