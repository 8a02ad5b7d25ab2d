"""Ingest raw trip files into hourly demand tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.operators.panel import get_covered_hours, build_dense_panels
from demandgrid.operators.trips import (
    OUTCOME_KEPT,
    count_trips_by_hour,
    count_trips_by_outcome,
    with_cleaning_outcome,
)
from demandgrid.session import run_concurrently, create_small_df
from demandgrid.settings import TripSettings
from demandgrid.sources.scratch import materialize, scratch_scope
from demandgrid.sources.table import OutputTable, PartitionedTable, write_output
from demandgrid.sources.trip_files import TripSource, TripFiles, delivery_partition


class DemandTables:
    """The zero-filled demand panel, stored as separate train and stream tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.train = OutputTable(spark, f"{folder}/train", schemas.DEMAND)
        self.stream = OutputTable(spark, f"{folder}/stream", schemas.DEMAND)

    def exist(self) -> bool:
        return self.train.exists() and self.stream.exists()

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``split`` column identifying each row's source."""
        train = self.train.read().withColumn("split", F.lit("train"))
        return train.unionByName(
            self.stream.read().withColumn("split", F.lit("stream"))
        )


def preprocess_months(
    zones: DataFrame,
    months: Iterable[int],
    raw_folder: str,
    folder: str,
    settings: TripSettings = TripSettings(),
) -> DemandTables:
    """Run :func:`preprocess` on the files for the given months, all of which must exist in ``raw_folder``."""
    files = TripFiles(zones.sparkSession, raw_folder)
    return preprocess(
        files, [settings.file_name(month) for month in months], zones, folder, settings
    )


@scratch_scope()
def preprocess(
    deliveries: TripSource,
    names: Sequence[str] | None,
    zones: DataFrame,
    folder: str,
    settings: TripSettings = TripSettings(),
) -> DemandTables:
    """Count valid trips in the named files, or all files, for every declared zone and overwrite both demand tables.

    A file covers the hours from its first valid pickup to its last. A missing file raises an error.
    """
    spark = zones.sparkSession
    file_counts = materialize(
        count_trips_by_hour(deliveries.read(names), zones, settings, by=["source_file"])
    )
    counts = file_counts.groupBy(schemas.ZONE_HOUR_KEY).agg(
        F.sum("trip_count").alias("trip_count")
    )
    train, stream = build_dense_panels(
        counts,
        zones,
        get_covered_hours(file_counts, by=["source_file"]),
        [settings.stream_start],
    )

    tables = DemandTables(spark, folder)
    run_concurrently(
        spark,
        lambda: tables.train.overwrite(train),
        lambda: tables.stream.overwrite(stream),
    )
    return tables


def quarantine_trips(
    trips: DataFrame,
    zones: DataFrame,
    path: str,
    settings: TripSettings = TripSettings(),
) -> DataFrame:
    """Write rejected trips to ``path``, unchanged except for an added ``outcome``, and return counts per outcome."""
    classified = with_cleaning_outcome(trips, zones, settings)
    return count_trips_by_outcome(
        trips, write_output(classified.filter(F.col("outcome") != OUTCOME_KEPT), path)
    )


class IncrementalTripCounts:
    """Hourly trip counts, updated incrementally as trip files arrive.

    Each source file's counts are stored in their own partition. A redelivered file therefore overwrites only its
    own counts, trips in another month's file are still included in the totals, and earlier files are never reread.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._label = delivery_partition(F.col("source_file"))
        self._table = PartitionedTable(
            spark, path, f"source_file string, {schemas.DEMAND}", part_by=self._label
        )

    def deliver(
        self,
        deliveries: TripSource,
        names: Sequence[str] | None,
        zones: DataFrame,
        settings: TripSettings = TripSettings(),
    ) -> None:
        """Ingest the named files, or all files. If a named file no longer has valid trips, clear its partition."""
        files = create_small_df(
            self._table.spark,
            [{"source_file": name} for name in names or ()],
            "source_file string",
        )
        partition_values = [value for (value,) in files.select(self._label).collect()]
        counts = count_trips_by_hour(
            deliveries.read(names), zones, settings, by=["source_file"]
        )
        self._table.replace_parts(counts, clear=partition_values)

    def read(self) -> DataFrame:
        """Return the total trip count and the number of contributing files per zone and hour."""
        grouped = self._table.read().groupBy(schemas.ZONE_HOUR_KEY)
        return grouped.agg(
            F.sum("trip_count").alias("trip_count"), F.count("*").alias("file_count")
        )
