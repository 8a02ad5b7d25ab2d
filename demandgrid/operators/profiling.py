"""Data profiling reports for inspecting raw data before it is processed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from demandgrid.functions import clock
from demandgrid.functions.calendar import build_calendar_columns, week_key
from demandgrid.functions.measures import finite_or_null
from demandgrid.operators.selection import RankQuery, find_values_at_ranks
from demandgrid.operators.trips import PICKUP_COL, pickup_hour
from demandgrid.settings import FeatureSettings
from demandgrid.sources.scratch import materialize

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}


def profile_files(trips: DataFrame) -> DataFrame:
    """Report each file's month (from its name), row count, pickup range and number of rows outside that month."""
    filename_month = F.regexp_extract(
        "source_file", r"((?!0000)[0-9]{4}-[0-9]{2})\.parquet\z", 1
    )
    monthly_stats = (
        trips.groupBy(
            "source_file",
            F.trunc(F.col(PICKUP_COL).cast("date"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(PICKUP_COL).alias("first"),
            F.max(PICKUP_COL).alias("last"),
        )
        .withColumn(
            "file_month", F.concat(filename_month, F.lit("-01")).try_cast("date")
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return monthly_stats.groupBy("source_file", "file_month").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.col("month").isNull()).alias("null_pickups"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
        count_rows_where(F.col("month") < F.col("file_month")).alias("rows_before"),
        count_rows_where(F.col("month") > F.col("file_month")).alias("rows_after"),
    )


def count_trips_by_calendar(trips: DataFrame) -> DataFrame:
    """Count raw trips per pickup hour, labelled with zero-based and ISO weekdays, the week key and the week start."""
    zero_based_cols = build_calendar_columns(FeatureSettings(monday=0))
    iso_cols = build_calendar_columns(FeatureSettings(monday=1))
    return (
        trips.select(pickup_hour().alias("pickup_hour"))
        .groupBy("pickup_hour")
        .agg(F.count("*").alias("trip_rows"))
        .withColumns(zero_based_cols)
        .withColumns(
            {
                "iso_day_of_week": iso_cols["day_of_week"],
                "iso_is_weekend": iso_cols["is_weekend"],
            }
        )
        .withColumns(week_key())
        .withColumn("week_start", clock.week_start("pickup_hour"))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, missing count, mean, stddev, min, max and exact quartiles of numeric and timestamp columns.

    Timestamps are converted to epoch seconds. Null, NaN and infinite values count as missing. Quartiles use the
    nearest-rank method: the smallest value with at least that fraction of the values at or below it.
    """

    def to_numeric(name: str) -> Column:
        is_timestamp = isinstance(df.schema[name].dataType, TimestampNTZType)
        return (
            clock.epoch_seconds(name)
            if is_timestamp
            else finite_or_null(F.col(name).cast("double"))
        ).alias(name)

    def build_summary(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            (F.count("*") - F.count(name)).alias("missing_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    numeric_df = df.select(*map(to_numeric, columns))
    summaries = materialize(
        numeric_df.agg(F.array(*map(build_summary, columns)).alias("rows")).select(
            F.inline("rows")
        )
    )
    rank_queries = {}
    for row in summaries.filter(F.col("value_count") > 0).collect():
        for quartile, percent in QUARTILES.items():
            rank = (row.value_count * percent + 99) // 100
            rank_queries[row.column_name, quartile] = RankQuery(
                row.column_name, rank, row.min_value, row.max_value
            )
    quartile_values = find_values_at_ranks(numeric_df, rank_queries)

    def build_quartile_column(quartile: str) -> Column:
        values = F.lit(
            [quartile_values.get((name, quartile)) for name in columns]
        ).cast("array<double>")
        return F.map_from_arrays(F.lit(list(columns)), values)[
            F.col("column_name")
        ].alias(quartile)

    return summaries.select(
        *summaries.columns[:-1], *map(build_quartile_column, QUARTILES), "max_value"
    )


def approximate_quartiles(
    df: DataFrame, key: str, measures: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of the finite values per key and measure.

    The quartiles come from mergeable sketches, so hot keys are partially aggregated before the shuffle.
    """
    probabilities = [percent / 100 for percent in QUARTILES.values()]
    summaries = []
    for name in measures:
        value = finite_or_null(F.col(name))
        estimates = F.percentile_approx(value, probabilities, round(1 / rank_error))
        summaries.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(value).alias("value_count"),
                F.min(value).alias("min_value"),
                *(
                    estimates[index].alias(quartile)
                    for index, quartile in enumerate(QUARTILES)
                ),
                F.max(value).alias("max_value"),
            )
        )
    key_summaries = df.groupBy(key).agg(F.array(*summaries).alias("summaries"))
    return key_summaries.select(key, F.inline("summaries")).filter(
        F.col("value_count") > 0
    )
