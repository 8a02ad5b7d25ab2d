"""Streaming aggregate tables: weekly totals, hourly trip counts and next-hour features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandgrid import schemas
from demandgrid.functions import clock
from demandgrid.operators.history import merge_history
from demandgrid.operators.messages import good_messages
from demandgrid.operators.point_in_time import build_next_hour_features
from demandgrid.operators.trips import count_trips_by_hour
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import FeatureSettings, TripSettings
from demandgrid.sources.scratch import materialize
from demandgrid.sources.table import PartitionedTable, month_partition
from demandgrid.streaming import micro_batches

_WEEKLY_TOTALS_SCHEMA = (
    "week_start timestamp_ntz, messages bigint, hour_count bigint, total_demand bigint, "
    "peak_hour_demand bigint, last_hour timestamp_ntz"
)


class WeeklyTotals:
    """Aggregates the count stream into one row per closed Monday-to-Sunday week, excluding the latest week.

    The state holds one row per hour, which is small enough to retain indefinitely. There is no watermark, so a
    message updates its week however late it arrives. The state is partitioned by the session's shuffle partition
    count, so read the stream with a session from :func:`demandgrid.session.new_session_with_partitions`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.weeks = PartitionedTable(spark, path, _WEEKLY_TOTALS_SCHEMA)

    def start(
        self, messages: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        valid_df = good_messages(messages)
        hourly_df = valid_df.groupBy("pickup_hour").agg(
            F.count("*").alias("messages"),
            F.sum(F.col("trip_count").cast("decimal(28,0)")).alias("demand"),
        )
        writer = hourly_df.writeStream.outputMode("complete").foreachBatch(
            self._store_weeks
        )
        return micro_batches.start(writer, checkpoint, every)

    def _store_weeks(self, hourly_df: DataFrame, _batch_id: int) -> None:
        weekly_df = hourly_df.groupBy(
            clock.week_start("pickup_hour").alias("week_start")
        ).agg(
            F.sum("messages").alias("messages"),
            F.count("*").alias("hour_count"),
            F.sum("demand").try_cast("bigint").alias("total_demand"),
            F.max("demand").try_cast("bigint").alias("peak_hour_demand"),
            F.max("pickup_hour").alias("last_hour"),
        )
        with_next_week_df = weekly_df.withColumn(
            "next_week", F.lead("week_start").over(Window.orderBy("week_start"))
        )
        self.weeks.overwrite(with_next_week_df.filter(F.col("next_week").isNotNull()))


class TripCounts:
    """Incrementally counts valid trips per zone and hour. Each batch rewrites only the affected month partitions."""

    def __init__(
        self, zones: DataFrame, path: str, settings: TripSettings = TripSettings()
    ):
        self.counts = PartitionedTable(
            zones.sparkSession, path, schemas.DEMAND, part_by=month_partition()
        )
        self._zones, self._settings = zones, settings

    def start(
        self, trips: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        return micro_batches.for_each_batch(trips, self.take, checkpoint, every)

    def take(self, batch_df: DataFrame, batch_key: str) -> None:
        def sum_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.unionByName(new_df)
                .groupBy(ZONE_HOUR_KEY)
                .agg(F.sum("trip_count").alias("trip_count"))
            )

        if self.counts.last_batch() != batch_key:
            self.counts.merge(
                materialize(count_trips_by_hour(batch_df, self._zones, self._settings)),
                sum_counts,
                batch=batch_key,
            )


class NextHourFeatures:
    """Maintains one row per zone with the lag and rolling features for the hour after its latest count.

    Each row also stores the counts in the lookback window, the only history that later messages can still affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FeatureSettings = FeatureSettings(),
    ):
        features_ddl = ", ".join(f"{name} double" for name in settings.trailing_columns)
        recent_ddl = "recent array<struct<pickup_hour:timestamp_ntz,trip_count:bigint,msg_offset:bigint>>"
        schema = f"zone_id bigint, next_hour timestamp_ntz, known_hours bigint, {features_ddl}, {recent_ddl}"
        self._zones = PartitionedTable(spark, path, schema)
        self._settings = settings

    def seed(self, demand_df: DataFrame) -> None:
        """Initialize the table from historical demand, unless it already exists."""
        if not self._zones.exists():
            seed_df = demand_df.withColumn("msg_offset", F.lit(None).cast("bigint"))
            self._zones.overwrite(build_next_hour_features(seed_df, self._settings))

    def start(
        self, messages: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        return micro_batches.for_each_batch(messages, self.take, checkpoint, every)

    def take(self, batch_df: DataFrame, batch_key: str) -> None:
        recent_df = self._zones.read().select("zone_id", F.inline("recent"))
        is_seeded = F.col("msg_offset").isNull()
        streamed_df = recent_df.filter(~is_seeded).unionByName(
            good_messages(batch_df).select(recent_df.columns)
        )
        history_df = merge_history(recent_df.filter(is_seeded), streamed_df)
        self._zones.overwrite(
            build_next_hour_features(history_df, self._settings), batch=batch_key
        )

    def read(self) -> DataFrame:
        return self._zones.read().drop("recent")
