"""Build the feature table and refresh it incrementally as counts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.operators.features import recompute_affected_features, build_features
from demandgrid.operators.history import merge_history
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import FeatureSettings
from demandgrid.sources.scratch import materialize
from demandgrid.sources.table import OutputTable, month_partition, read_input


class FeatureTable:
    """Features per zone and hour, partitioned by month so that a refresh rewrites only the affected partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        self._settings = settings
        self._table = OutputTable(
            spark,
            path,
            schemas.feature_table_schema(settings),
            part_by=month_partition(),
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def build(self, demand_path: str) -> DataFrame:
        """Overwrite the table with features built from a demand table, and return the written rows."""
        demand = read_input(self._table.spark, demand_path, schemas.DEMAND)
        self._table.overwrite(build_features(demand, self._settings))
        return self.read()

    def refresh(self, demand: DataFrame, valid_messages: DataFrame) -> DataFrame:
        """Apply messages to the table built from ``demand``, upserting and returning the affected rows.

        ``change_kind`` is ``update`` for an existing row and ``insert`` for a new one.
        """
        is_changed = (
            F.col("merge_action").isin("inserted", "updated").alias("is_changed")
        )
        history = merge_history(demand, valid_messages, by_zone=True).select(
            *ZONE_HOUR_KEY, "trip_count", is_changed
        )
        affected = materialize(recompute_affected_features(history, self._settings))

        # Compare keys only, and only for month partitions that already exist.
        candidate_keys = affected.select(ZONE_HOUR_KEY).filter(
            month_partition().cast("string").isin(self._table.labels())
        )
        existing_keys = materialize(
            self.read()
            .select(ZONE_HOUR_KEY)
            .join(candidate_keys, ZONE_HOUR_KEY, "semi")
        )
        self._table.upsert(affected, ZONE_HOUR_KEY)
        updates = existing_keys.withColumn("change_kind", F.lit("update"))
        return affected.join(updates, ZONE_HOUR_KEY, "left").fillna(
            "insert", "change_kind"
        )
