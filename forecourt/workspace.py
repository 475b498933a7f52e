"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result that several steps need is written there as Parquet. Unlike a cache it survives the
loss of an executor, and it gives the planner a true size to choose join strategies by.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forecourt.errors import ConfigurationError
from forecourt.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_root(spark)}/forecourt/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an ``Observation`` of the named aggregates, which are computed during the next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store data materialised within the block in a new scratch folder, and delete that folder on exit."""
    folder = new_folder(spark, "scratch")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        file_system, scratch_path = files.get_fs_and_path(spark, folder)
        file_system.delete(scratch_path, True)


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` (or else the application) exits."""
    return f"{_scratch_scope.get() or _application_scratch_folder(spark)}/{uuid.uuid4().hex}"


def _application_scratch_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, shared_root(spark))
    if key not in _application_folders:
        folder = new_folder(spark, "scratch")
        file_system, scratch_path = files.get_fs_and_path(spark, folder)
        file_system.mkdirs(scratch_path)
        file_system.deleteOnExit(scratch_path)
        _application_folders[key] = folder
    return _application_folders[key]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a ``scratch_folder`` as Parquet and reading them back."""
    return files.write_parquet(rows, scratch_folder(rows.sparkSession))


def materialize_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and compute named aggregates over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # Each wrapper holds its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
