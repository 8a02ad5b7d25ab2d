"""Batch and streaming readers for the service's input tables, using explicit schemas."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandgrid import schemas
from demandgrid.sources.file_stream import (
    default_batch_bytes,
    create_file_stream_reader,
)
from demandgrid.sources.files import StoragePath
from demandgrid.sources.scratch import create_scratch_folder
from demandgrid.sources.topic import FolderTopic

_SCHEMAS = {
    "zones": schemas.ZONES,
    "trips": schemas.TRIPS,
    "zone_counts": schemas.DEMAND,
    "count_messages": schemas.MESSAGES,
    "forecast_requests": schemas.REQUESTS,
    "training_runs": schemas.RUNS,
    "model_versions": schemas.VERSIONS,
    "served_models": schemas.SERVED_MODELS,
}

# Unique ID column of each table that holds raw JSON strings.
_TEXT_TABLE_ID_COLUMNS = {
    "count_messages": "msg_offset",
    "forecast_requests": "request_id",
}
_MIN_BYTES_PER_CORE = 2**20


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables, each stored as a file or folder named ``<name>.parquet``.

    ``batch_bytes`` is the approximate micro-batch size for streaming reads; the default scales with the core count.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int | None = None

    @property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return self.read("zones")

    @property
    def trips(self) -> DataFrame:
        """Raw trip records, each with its source file name."""
        return self.read("trips")

    @property
    def zone_counts(self) -> DataFrame:
        """Stored demand, with at most one row per zone and hour."""
        return self.read("zone_counts")

    @property
    def count_messages(self) -> DataFrame:
        """Archived messages from the hourly count topic."""
        return self.read("count_messages")

    @property
    def forecast_requests(self) -> DataFrame:
        """Archived forecast requests."""
        return self.read("forecast_requests")

    @property
    def training_runs(self) -> DataFrame:
        """The training run log."""
        return self.read("training_runs")

    @property
    def model_versions(self) -> DataFrame:
        """The registered versions of the logged models."""
        return self.read("model_versions")

    @property
    def served_models(self) -> DataFrame:
        """The exported tree ensembles used by the live service."""
        return self.read("served_models")

    def path_of(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self._on_all_cores(
            table_name,
            self.spark.read.schema(_SCHEMAS[table_name]).parquet(
                self.path_of(table_name)
            ),
        )

    def stream(self, table_name: str) -> DataFrame:
        """Stream a table's existing files in bounded micro-batches, followed by any new files."""
        reader = create_file_stream_reader(
            self.spark, _SCHEMAS[table_name], self.batch_bytes
        )
        # The file stream source rejects a single-file path but accepts a glob that matches only that path.
        return self._on_all_cores(
            table_name, reader.parquet(f"{self.folder}/{table_name}[.]parquet")
        )

    def messages_in_order(self) -> DataFrame:
        """Stream the count messages in bounded micro-batches ordered by offset.

        A table's files are unordered, so a table larger than one micro-batch is first range-partitioned by offset
        and published to a topic.
        """
        size_bytes = StoragePath(self.spark, self.path_of("count_messages")).size()
        num_batches = math.ceil(
            size_bytes / (self.batch_bytes or default_batch_bytes(self.spark))
        )
        if num_batches <= 1:
            return self.stream("count_messages")
        topic = FolderTopic(self.spark, create_scratch_folder(self.spark, "topic"))
        num_files = num_batches * self.spark.sparkContext.defaultParallelism
        topic.publish(self.count_messages.repartitionByRange(num_files, "msg_offset"))
        return topic.stream(self.batch_bytes)

    def _on_all_cores(self, table_name: str, df: DataFrame) -> DataFrame:
        """Repartition small JSON tables across all cores. They compress so well that one task would parse millions of rows."""
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            table_name in _TEXT_TABLE_ID_COLUMNS
            and StoragePath(self.spark, self.path_of(table_name)).size()
            < num_cores * _MIN_BYTES_PER_CORE
        ):
            return df.repartition(num_cores, _TEXT_TABLE_ID_COLUMNS[table_name])
        return df
