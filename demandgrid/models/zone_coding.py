"""Categorical encoding of zones, fitted once during training and reused for serving."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators.ordering import with_row_index
from demandgrid.settings import FeatureSettings
from demandgrid.sources.scratch import materialize

# Target-encoded zone feature that the trees split on.
ZONE_LEVEL = "zone_level"

_SCHEMA = f"zone_id bigint, zone_code bigint, {ZONE_LEVEL} double"


@dataclass(frozen=True)
class ZoneEncoding:
    """Assigns 0-based codes to the training zones in ID order. All unseen zones share the next code.

    Trees split on the target encoding ``zone_level`` (a zone's mean training count), never on the ID or code. Under
    squared error, the optimal binary split of categories is a threshold on their means (Fisher, 1958). Unlike one bin
    per category, its cost does not grow with the number of zones.
    """

    codes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> ZoneEncoding:
        zone_means_df = train_df.groupBy("zone_id").agg(
            F.avg("trip_count").alias(ZONE_LEVEL)
        )
        return cls(materialize(with_row_index(zone_means_df, "zone_code", ["zone_id"])))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ZoneEncoding:
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.codes.write.parquet(path)

    def with_code(self, df: DataFrame) -> DataFrame:
        """Add ``zone_code`` and ``is_seen``."""
        encoded_df = df.join(self.codes.drop(ZONE_LEVEL), "zone_id", "left")
        return encoded_df.withColumn("is_seen", F.col("zone_code").isNotNull()).fillna(
            self.codes.count(), "zone_code"
        )

    def with_level(self, df: DataFrame) -> DataFrame:
        """Add ``zone_level``, which is null for zones not seen in training."""
        return df.join(self.codes.drop("zone_code"), "zone_id", "left")

    def as_model_inputs(self, df: DataFrame, settings: FeatureSettings) -> DataFrame:
        """Add ``zone_level`` to feature rows and impute values for unseen zones and zone-hours.

        Without imputation, these rows would be scored as if they had no demand. ``zone_level`` falls back to the
        row's longest rolling mean, and ``zone_hour_avg`` to the mean of its whole-day lags.
        """

        def mean_of(names: list[str]) -> Column:
            names = names or list(settings.lag_columns)
            return sum(map(F.col, names)) / len(names)

        longest_mean = sorted(settings.mean_columns, key=settings.mean_columns.get)[-1:]
        daily_lags = [
            name for name, lag in settings.lag_columns.items() if lag % 24 == 0
        ]
        zone_hour_avg = F.coalesce(
            F.when(F.col(ZONE_LEVEL).isNotNull(), F.col("zone_hour_avg")),
            mean_of(daily_lags),
        )
        zone_level = F.coalesce(ZONE_LEVEL, mean_of(longest_mean))
        return self.with_level(df).withColumns(
            {ZONE_LEVEL: zone_level, "zone_hour_avg": zone_hour_avg}
        )
