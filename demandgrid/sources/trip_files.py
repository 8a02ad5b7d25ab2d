"""Read raw trip deliveries by name, from a landing directory or a consolidated table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.sources.file_stream import create_file_stream_reader
from demandgrid.sources.files import StoragePath

_SCHEMA = f"source_file string, {schemas.TRIP_FIELDS}"


class TripSource(Protocol):
    """A source of named trip deliveries, typically one per month."""

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read all deliveries or only the named ones. Raise ``FileNotFoundError`` if a named one is missing."""


class TripFiles:
    """A landing directory with one Parquet file or subdirectory per delivery.

    Only ``source_file`` and the seven columns needed for forecasting are read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = StoragePath(spark, folder)

    def names(self) -> list[str]:
        return self._folder.names()

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        names = (
            self.names() if names is None else _require_deliveries(names, self.names())
        )
        paths = [f"{self._folder.uri}/{name}" for name in names]
        return self._named(self.spark.read.schema(_SCHEMA).parquet(*paths))

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream trips from all deliveries as they arrive."""
        self._folder.make_folder()
        reader = create_file_stream_reader(self.spark, _SCHEMA, batch_bytes)
        return self._named(reader.parquet(self._folder.uri, recursiveFileLookup=True))

    def land(self, trips: DataFrame) -> list[str]:
        """Write one delivery per ``source_file`` and return the delivery names.

        Each delivery is published atomically.
        """
        staging_dir = self._folder / f"_incoming-{uuid.uuid4().hex}"
        with_delivery_df = trips.withColumn(
            "delivery", delivery_partition(F.col("source_file"))
        )
        with_delivery_df.write.partitionBy("delivery").parquet(staging_dir.uri)
        names = [
            partition_dir.removeprefix("delivery=")
            for partition_dir in staging_dir.names()
        ]
        for name in names:
            (staging_dir / f"delivery={name}").publish_as(self._folder / name)
        return names

    def _named(self, trips: DataFrame) -> DataFrame:
        """Fill null ``source_file`` values with the delivery name from the file path."""
        path = F.regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?/", "")
        delivery_name = F.split_part(path, F.lit("/"), F.lit(self._folder.depth + 1))
        return trips.withColumn("source_file", F.coalesce("source_file", delivery_name))


class TripTable:
    """A table of trips in which ``source_file`` identifies the delivery."""

    def __init__(self, trips: DataFrame):
        self._trips = trips

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        if names is None:
            return self._trips
        filtered_df = self._trips.filter(F.col("source_file").isin(list(names)))
        _require_deliveries(
            names,
            [
                name
                for (name,) in filtered_df.select("source_file").distinct().collect()
            ],
        )
        return filtered_df


def delivery_partition(source_file: Column) -> Column:
    """Return ``source_file`` if it is a safe directory name, otherwise its SHA-256 hash."""
    is_safe = source_file.rlike(r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,127}\z")
    return F.when(is_safe, source_file).otherwise(F.sha2(source_file, 256))


def _require_deliveries(
    requested: Sequence[str], available: Sequence[str]
) -> list[str]:
    missing = sorted(set(requested) - set(available))
    if missing:
        raise FileNotFoundError(
            f"these trip files have not landed: {', '.join(missing)}"
        )
    return sorted(set(requested))
