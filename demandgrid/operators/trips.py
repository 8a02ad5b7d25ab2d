"""Clean raw trip records and aggregate them into hourly counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.measures import is_positive
from demandgrid.settings import TripSettings

PICKUP_COL = "tpep_pickup_datetime"
OUTCOME_KEPT = "kept"


def clean_trips(
    trips: DataFrame, zones: DataFrame, settings: TripSettings = TripSettings()
) -> DataFrame:
    """Return the valid trips, with the seven required columns under their internal names.

    A trip is valid if its pickup is in the configured year and in a declared zone, and its distance and fare
    are positive. Rows are not deduplicated.
    """
    return in_declared_zones(clean_trips_without_zone_check(trips, settings), zones)


def clean_trips_without_zone_check(
    trips: DataFrame, settings: TripSettings = TripSettings()
) -> DataFrame:
    """Like :func:`clean_trips`, but without the zone filter, for jobs that validate zones after aggregating."""
    return trips.filter(_passes_value_checks(settings)).select(
        F.col(PICKUP_COL).alias("pickup_dt"),
        F.col("tpep_dropoff_datetime").alias("dropoff_dt"),
        F.col("pulocationid").alias("zone_id"),
        "trip_distance",
        "passenger_count",
        "fare_amount",
        "total_amount",
    )


def in_declared_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep rows whose ``zone_id`` is in ``zones``. Spark broadcasts a small zone table, or else splits skewed zones."""
    return rows.join(zones, "zone_id", "semi").select(rows.columns)


def count_trips_by_hour(
    trips: DataFrame,
    zones: DataFrame,
    settings: TripSettings = TripSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count valid trips per zone, hour and the ``by`` columns. Hours without trips produce no rows.

    Zones are validated after aggregation, so the join sees one row per hour even for heavily skewed zones.
    """
    counts = (
        trips.filter(_passes_value_checks(settings))
        .select(
            *by,
            F.col("pulocationid").alias("zone_id"),
            pickup_hour().alias("pickup_hour"),
        )
        .groupBy(*by, "zone_id", "pickup_hour")
        .agg(F.count("*").alias("trip_count"))
    )
    return in_declared_zones(counts, zones)


def pickup_hour() -> Column:
    """Return a raw trip's pickup time truncated to the hour. Selecting it drops trips with a null pickup time."""
    return F.window(PICKUP_COL, "1 hour").start


def with_cleaning_outcome(
    trips: DataFrame, zones: DataFrame, settings: TripSettings = TripSettings()
) -> DataFrame:
    """Add ``outcome``: the first validation rule that a trip fails, or ``kept``."""
    declared_zones = zones.select(
        F.col("zone_id").alias("pulocationid"), F.lit(True).alias("is_declared")
    )
    outcome = (
        F.when(F.col(PICKUP_COL).isNull(), "no_pickup_time")
        .when(~is_positive(F.col("trip_distance")), "bad_distance")
        .when(~is_positive(F.col("fare_amount")), "bad_fare")
        .when(F.col("is_declared").isNull(), "unknown_zone")
        .when(~_is_in_year(settings.year), "wrong_year")
        .otherwise(OUTCOME_KEPT)
    )
    return trips.join(declared_zones, "pulocationid", "left").select(
        *trips.columns, outcome.alias("outcome")
    )


def count_trips_by_outcome(trips: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count trips per file and outcome, with their share of the file. Trips not in ``rejected`` count as kept."""
    file_totals = (
        trips.groupBy("source_file")
        .agg(F.count("*").alias("rows"))
        .withColumn("outcome", F.lit(OUTCOME_KEPT))
    )
    rejected_counts = rejected.groupBy("source_file", "outcome").agg(
        F.count("*").alias("rows")
    )
    file_window = Window.partitionBy("source_file")
    is_total_row = F.col("outcome") == OUTCOME_KEPT
    kept_rows = F.sum(
        F.when(is_total_row, F.col("rows")).otherwise(-F.col("rows"))
    ).over(file_window)
    trip_rows = F.when(is_total_row, kept_rows).otherwise(F.col("rows"))
    counts = file_totals.unionByName(rejected_counts).select(
        "source_file",
        "outcome",
        trip_rows.alias("trip_rows"),
        (trip_rows / F.max("rows").over(file_window)).alias("share"),
    )
    return counts.filter(F.col("trip_rows") > 0)


def _passes_value_checks(settings: TripSettings) -> Column:
    return (
        _is_in_year(settings.year)
        & is_positive(F.col("trip_distance"))
        & is_positive(F.col("fare_amount"))
    )


def _is_in_year(year: int) -> Column:
    """Build a range predicate on the raw column, which is pushed down to the Parquet scan, unlike ``year(...)``."""
    pickup = F.col(PICKUP_COL)
    return (pickup >= clock.timestamp_literal(datetime(year, 1, 1))) & (
        pickup < clock.timestamp_literal(datetime(year + 1, 1, 1))
    )
