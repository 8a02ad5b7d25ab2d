"""Shared reader configuration for all file streams."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Limits the backlog read per micro-batch, which bounds how much a restarted stream has to reprocess.
BATCH_BYTES_PER_CORE = 256 * 2**20


def default_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def create_file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age, with micro-batches of about ``batch_bytes`` and at least one file."""
    # By default, Spark silently skips files more than a week older than the newest file it has seen.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": batch_bytes or default_batch_bytes(spark),
    }
    return spark.readStream.schema(schema).options(**options)
