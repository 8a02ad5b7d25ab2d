"""Queries on raw trips: profiling, cleaning and aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import panel, profiling, trips
from demandgrid.plans import preprocessing
from demandgrid.queries.inputs import Inputs
from demandgrid.sources.scratch import materialize
from demandgrid.sources.trip_files import TripFiles, TripTable


def scan_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the monthly files, read them by name and profile the contents of each."""
    inputs = Inputs(spark, data_dir)
    trip_files = TripFiles(spark, inputs.scratch("raw"))
    return profiling.profile_files(trip_files.read(trip_files.land(inputs.trips)))


def describe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, missing count, mean, stddev, min, max and exact quartiles for the seven required columns."""
    raw_df = Inputs(spark, data_dir).trips
    return profiling.describe(
        raw_df, raw_df.drop("source_file", "payment_type").columns
    )


def approx_trip_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of distance, fare and total amount for valid trips, per pickup zone."""
    inputs = Inputs(spark, data_dir)
    measure_columns = ["trip_distance", "fare_amount", "total_amount"]
    quartiles_df = profiling.approximate_quartiles(
        trips.clean_trips_without_zone_check(inputs.trips), "zone_id", measure_columns
    )
    return trips.in_declared_zones(quartiles_df, inputs.zones)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup hour, with calendar features for both weekday numberings and both week definitions."""
    return profiling.count_trips_by_calendar(Inputs(spark, data_dir).trips)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with standardized column names."""
    inputs = Inputs(spark, data_dir)
    return trips.clean_trips(inputs.trips, inputs.zones)


def trip_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trips and return trip counts by source file and validation outcome."""
    inputs = Inputs(spark, data_dir)
    return preprocessing.quarantine_trips(
        inputs.trips, inputs.zones, inputs.scratch("quarantine")
    )


def dense_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense panel of pickups for all declared zones and all hours, so that row lags equal time lags."""
    inputs = Inputs(spark, data_dir)
    counts_df = materialize(trips.count_trips_by_hour(inputs.trips, inputs.zones))
    return panel.build_dense_panel(
        counts_df, inputs.zones, panel.get_covered_hours(counts_df)
    )


def preprocess_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled train and stream demand tables from the monthly files, and read both back."""
    inputs = Inputs(spark, data_dir)
    return preprocessing.preprocess(
        TripTable(inputs.trips), None, inputs.zones, inputs.scratch("demand")
    ).read()


def merge_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files into the stored hourly counts, loading the last file separately and then redelivering it."""
    inputs = Inputs(spark, data_dir)
    incremental_counts = preprocessing.IncrementalTripCounts(
        spark, inputs.scratch("counts")
    )
    last_file = (
        inputs.trips.select("source_file")
        .distinct()
        .agg(F.max("source_file"))
        .first()[0]
    )
    if last_file is not None:
        incremental_counts.deliver(
            TripTable(inputs.trips.filter(F.col("source_file") != last_file)),
            None,
            inputs.zones,
        )
        for _ in range(2):
            incremental_counts.deliver(
                TripTable(inputs.trips), [last_file], inputs.zones
            )
    return incremental_counts.read()
