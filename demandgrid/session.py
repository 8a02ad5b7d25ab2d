"""SparkSession setup and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import operator
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_LOCAL_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Hourly counts compress to about one byte per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep a window partition with two years of one zone's data in memory, avoiding the spillable buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "20000",
    # Capturing the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages, so caching generated classes lets them reuse JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def create_local_session(
    cores: int | str = "*", memory: str = "8g", config: Mapping[str, str] | None = None
) -> SparkSession:
    """A session for one machine. On a cluster, use ``spark-submit`` and set ``spark.checkpoint.dir``."""
    resource_config = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": os.cpu_count() if cores == "*" else cores,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("demandgrid")
    return builder.config(
        map={**_LOCAL_CONFIG, **resource_config, **(config or {})}
    ).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session, falling back to one configured by ``spark-submit`` and then to a local one."""
    if (
        SparkSession.getActiveSession() is None
        and "PYSPARK_GATEWAY_PORT" not in os.environ
    ):
        return create_local_session()
    return (
        SparkSession.builder.appName("demandgrid")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def new_session_with_partitions(
    spark: SparkSession, num_partitions: int = 4
) -> SparkSession:
    """Create an isolated session for a small-state stream, so its shuffle partition count affects no other query."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run log entry, using Arrow so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so their Spark jobs overlap, and return results in input order.

    Boosting runs a long sequence of short jobs, so a single fit leaves idle executors that another fit can use.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, operator.call, steps)
