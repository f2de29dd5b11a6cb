"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory set by ``spark.checkpoint.dir``, in a
per-application subdirectory that is removed on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shoptrail.folders import Folder, ManagedFolder
from shoptrail.settings import CHECKPOINT_DIR

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[SparkContext, ManagedFolder] = {}
_scope_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root is None and not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    return root or tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return _create_scratch_folder(spark, label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context when it exits.

    Required for work that repeats throughout an application's lifetime, such as micro-batches.
    """
    folder = _create_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage, allows column pruning in later passes and gives Spark an accurate size.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


def keeps_only_its_result[**P](
    operator: Callable[Concatenate[DataFrame, P], DataFrame],
) -> Callable[Concatenate[DataFrame, P], DataFrame]:
    """Wrap an operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, "rows")
        with scratch_scope(rows.sparkSession):
            return _write_and_read_back(operator(rows, *args, **kwargs), path)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of this context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built in this context as soon as it completes.

    Otherwise they remain until garbage collection and accumulate in iterative jobs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(_scope_folder.get() or _get_application_folder(spark), label)


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    if spark.sparkContext not in _application_folders:
        folder = ManagedFolder(Folder(spark, get_shared_root(spark)), "shoptrail")
        folder.create()
        folder.remove_at_exit()
        _application_folders[spark.sparkContext] = folder
    return _application_folders[spark.sparkContext]
