"""Merge stored demand with duplicate, corrected or late messages into one count per zone and hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import RETENTION
from demandgrid.sources.sizing import ROWS_PER_TASK, estimate_task_count


def get_latest_writes(valid_messages: DataFrame) -> DataFrame:
    """Return the message with the highest offset per zone and hour, with its arrival time as ``written_at``.

    Uses an aggregation instead of a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    return valid_messages.groupBy(ZONE_HOUR_KEY).agg(
        F.max_by("trip_count", "msg_offset").alias("trip_count"),
        F.max("msg_offset").alias("msg_offset"),
        F.max_by("received_at", "msg_offset").alias("written_at"),
    )


def merge_history(
    stored_demand: DataFrame, valid_messages: DataFrame, by_zone: bool = False
) -> DataFrame:
    """Upsert the latest message per zone and hour into the stored demand.

    ``merge_action`` records the outcome for each key: ``kept`` if it has no message, ``inserted`` if it has no
    stored count, otherwise ``updated`` or ``confirmed``.

    Set ``by_zone`` when the history is used to build features. Large inputs are then repartitioned by zone into
    tasks of bounded size, matching the partitioning that the feature windows use.
    """
    num_partitions = (
        estimate_task_count(stored_demand, valid_messages) if by_zone else None
    )
    if num_partitions:
        valid_messages = _deduplicate_per_offset_range(valid_messages, num_partitions)
    combined = stored_demand.select(
        *ZONE_HOUR_KEY, F.col("trip_count").alias("stored")
    ).unionByName(
        valid_messages.select(
            *ZONE_HOUR_KEY, F.col("trip_count").alias("sent"), "msg_offset"
        ),
        allowMissingColumns=True,
    )
    partitioned = (
        combined.repartition(num_partitions, "zone_id") if num_partitions else combined
    )
    merged = partitioned.groupBy(ZONE_HOUR_KEY).agg(
        F.max("stored").alias("stored"),
        F.max_by("sent", "msg_offset").alias("sent"),
        F.max("msg_offset").alias("msg_offset"),
    )
    action = (
        F.when(F.col("sent").isNull(), "kept")
        .when(F.col("stored").isNull(), "inserted")
        .when(F.col("sent") == F.col("stored"), "confirmed")
        .otherwise("updated")
    )
    trip_count = F.coalesce("sent", "stored")
    return merged.select(
        *ZONE_HOUR_KEY,
        trip_count.alias("trip_count"),
        "msg_offset",
        action.alias("merge_action"),
    )


def merge_demand(
    stored_demand: DataFrame, valid_messages: DataFrame, by_zone: bool = False
) -> DataFrame:
    """Return only the key columns and ``trip_count`` from :func:`merge_history`."""
    return merge_history(stored_demand, valid_messages, by_zone).select(
        *ZONE_HOUR_KEY, "trip_count"
    )


def upsert_demand(demand: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``demand`` by zone and hour."""
    updates = updates.select(*ZONE_HOUR_KEY, "trip_count")
    return (
        demand.join(updates, ZONE_HOUR_KEY, "anti")
        .select(updates.columns)
        .unionByName(updates)
    )


def filter_unexpired_entries(
    entries: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the store entries written less than ``retention`` ago, adding ``expires_at``."""
    with_expiry = entries.withColumn(
        "expires_at", F.col("written_at") + F.lit(retention)
    )
    return with_expiry.filter(F.col("expires_at") > clock.timestamp_literal(now))


def get_topic_tail(
    messages: DataFrame, now: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Return the raw messages from the first unexpired offset onward, which determine the live entries.

    Earlier messages have expired and cannot supersede a live one, so they do not need to be decoded.
    """
    unexpired = messages.filter(
        F.col("received_at") > clock.timestamp_literal(now) - F.lit(retention)
    )
    first_offset = unexpired.agg(F.min("msg_offset")).first()[0]
    return messages.filter(F.col("msg_offset") >= F.lit(first_offset))


def store_key(time_col: Column | str = "pickup_hour") -> Column:
    """Build an entry's key for the key-value store, such as ``zone:7:2025-03-01T09:00:00``."""
    return F.concat_ws(
        ":",
        F.lit("zone"),
        F.col("zone_id").cast("string"),
        clock.format_iso_timestamp(time_col),
    )


def estimate_store_size(
    valid_messages: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """For each day with messages, count the writes and estimate the distinct keys written within ``retention``.

    Each day is aggregated into one HyperLogLog sketch with a standard error of 0.6 percent, so individual keys
    are never shuffled and the window processes one row per day.
    """
    daily_stats = valid_messages.groupBy(
        F.col("received_at").cast("date").alias("received_day")
    ).agg(
        F.count("*").alias("writes"),
        F.hll_sketch_agg(F.xxhash64(*ZONE_HOUR_KEY), 15).alias("keys"),
    )
    retention_window = Window.orderBy(F.unix_date("received_day")).rangeBetween(
        1 - retention.days, 0
    )
    live_keys = F.hll_sketch_estimate(F.hll_union_agg("keys").over(retention_window))
    return daily_stats.select("received_day", "writes", live_keys.alias("live_keys"))


def _deduplicate_per_offset_range(
    valid_messages: DataFrame, num_partitions: int
) -> DataFrame:
    """Keep the latest message per key and offset range, so a hot key is deduplicated across many tasks."""
    bucketed = valid_messages.withColumn(
        "stretch", F.expr(f"msg_offset div {ROWS_PER_TASK}")
    )
    return (
        bucketed.repartition(num_partitions, *ZONE_HOUR_KEY, "stretch")
        .groupBy(*ZONE_HOUR_KEY, "stretch")
        .agg(
            F.max_by("trip_count", "msg_offset").alias("trip_count"),
            F.max("msg_offset").alias("msg_offset"),
        )
    )
