"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from demandgrid.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder accessible to all executors, kept until the scratch scope or the application ends."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark), prefix)
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a block or function on exit. Results must be persisted elsewhere."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back, so that it is computed only once.

    Unlike ``cache()``, this truncates the lineage and needs no ``unpersist()``. Unlike ``checkpoint()``, it gives
    downstream queries column pruning, predicate pushdown and accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = f"{create_scratch_folder(spark, 'frame')}/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage and return the checkpointed DataFrame."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="demandgrid-"))
    return configured_dir or sc.getCheckpointDir()
