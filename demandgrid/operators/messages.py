"""Encode and decode hourly count messages, and report on their delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.calendar import week_key
from demandgrid.functions.strict_json import (
    IntegerField,
    TimestampField,
    parse_json_fields,
)
from demandgrid.operators.ordering import (
    RANGE_COL,
    partition_by_range,
    with_preceding_aggregates,
    with_row_index,
)
from demandgrid.operators.panel import PUBLISHED_ORDER
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.sources.scratch import materialize

OK = "ok"

_JSON_FIELDS = [
    IntegerField("zone_id"),
    TimestampField("pickup_hour", r"\d{4}-\d\d-\d\dT\d\d:00:00"),
    IntegerField("trip_count"),
]


def encode(demand: DataFrame, sent_at: datetime, first_offset: int = 1) -> DataFrame:
    """Encode each demand row as a JSON message received at ``sent_at``, with offsets ordered by hour and zone."""
    payload = F.concat(
        F.lit('{"zone_id":'),
        "zone_id",
        F.lit(',"pickup_hour":"'),
        clock.format_iso_timestamp("pickup_hour"),
        F.lit('","trip_count":'),
        "trip_count",
        F.lit("}"),
    )
    return with_row_index(demand, "position", PUBLISHED_ORDER).select(
        (F.col("position") + first_offset).alias("msg_offset"),
        clock.timestamp_literal(sent_at).alias("received_at"),
        payload.alias("payload"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse ``payload``, adding ``status`` and, where the status is ``ok``, the zone, hour and count.

    Otherwise ``status`` holds the first error: ``bad_json``, ``bad_zone``, ``bad_time`` or ``bad_count``.
    Only the format is validated, so negative counts and undeclared zones pass.
    """
    status = (
        F.when(~F.col("is_object"), "bad_json")
        .when(F.col("zone_id").isNull(), "bad_zone")
        .when(F.col("pickup_hour").isNull(), "bad_time")
        .when(F.col("trip_count").isNull(), "bad_count")
        .otherwise(OK)
    )
    value_cols = [
        F.when(status == OK, F.col(field.name)).alias(field.name)
        for field in _JSON_FIELDS
    ]
    return parse_json_fields(messages, "payload", _JSON_FIELDS).select(
        *messages.columns, status.alias("status"), *value_cols
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages whose status is ``ok``."""
    return decoded.filter(F.col("status") == OK).select(
        "msg_offset", "received_at", *ZONE_HOUR_KEY, "trip_count"
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Decode raw messages and keep the valid ones."""
    return filter_valid_messages(decode(messages))


def with_lateness(
    valid_messages: DataFrame, earlier_weeks: DataFrame | None = None
) -> DataFrame:
    """Add ``week_start`` and ``is_late``, which is true if a message for a later week arrived first.

    Only the first offset of each week matters, so the messages are not sorted. ``earlier_weeks`` supplies the
    ``week_start`` and ``first_offset`` of previously read messages. ``valid_messages`` is read twice.
    """
    with_week = valid_messages.withColumn("week_start", clock.week_start("pickup_hour"))
    arrivals = with_week.select("week_start", F.col("msg_offset").alias("first_offset"))
    if earlier_weeks is not None:
        arrivals = arrivals.unionByName(earlier_weeks.select(arrivals.columns))
    later_weeks_window = Window.orderBy(F.desc("week_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    closing_offsets = (
        arrivals.groupBy("week_start")
        .agg(F.min("first_offset").alias("first_offset"))
        .select(
            "week_start",
            F.min("first_offset").over(later_weeks_window).alias("closed_by"),
        )
    )
    is_late = F.coalesce(F.col("msg_offset") > F.col("closed_by"), F.lit(False))
    # Years have four digits, which bounds the broadcast at about half a million weeks.
    return (
        with_week.join(F.broadcast(closing_offsets), "week_start")
        .withColumn("is_late", is_late)
        .drop("closed_by")
    )


def audit_delivery(valid_messages: DataFrame) -> DataFrame:
    """Report weekly counts of first writes, duplicates, corrections and late messages, with delay statistics."""
    valid_messages = materialize(valid_messages)
    delay = clock.seconds_between(
        F.col("pickup_hour") + clock.hours_interval(1), "received_at"
    )
    key_stats = materialize(
        with_lateness(valid_messages)
        .withColumn("delay", delay)
        .groupBy("week_start", *ZONE_HOUR_KEY)
        .agg(
            F.count("*").alias("messages"),
            (F.min("trip_count") < F.max("trip_count")).alias("was_corrected"),
            F.count_if("is_late").alias("late_messages"),
            F.max("delay").alias("max_delay"),
            F.sum(F.col("delay").cast("double")).alias("total_delay"),
        )
    )
    weekly_corrections = _count_weekly_corrections(
        valid_messages.join(key_stats.filter("was_corrected"), ZONE_HOUR_KEY, "semi")
    )
    weekly_stats = key_stats.groupBy("week_start").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("first_writes"),
        F.sum("late_messages").alias("late_messages"),
        F.max("max_delay").alias("max_delay_s"),
        (F.sum("total_delay") / F.sum("messages")).alias("mean_delay_s"),
    )
    corrections = F.coalesce("corrections", F.lit(0))
    return weekly_stats.join(weekly_corrections, "week_start", "left").select(
        "week_start",
        "messages",
        "first_writes",
        (F.col("messages") - F.col("first_writes") - corrections).alias("repeats"),
        corrections.alias("corrections"),
        "late_messages",
        "max_delay_s",
        "mean_delay_s",
    )


def build_arrival_windows(valid_messages: DataFrame) -> DataFrame:
    """Group consecutive messages with the same week key into windows, excluding the last window, which is still open.

    Messages are ordered by offset. Runs are detected within each offset range, then merged across range boundaries.
    """
    year, week = week_key().values()
    within_range_window = Window.partitionBy(RANGE_COL).orderBy("msg_offset")
    partial_runs = materialize(
        partition_by_range(
            materialize(
                valid_messages.select("msg_offset", "pickup_hour", "trip_count")
            ),
            ["msg_offset"],
            read_once=True,
        )
        .withColumn("key", year * 100 + week)
        .withColumn(
            "opens", _change_flag(F.col("key"), F.lag("key").over(within_range_window))
        )
        .withColumn("piece_no", F.sum("opens").over(within_range_window))
        .groupBy(RANGE_COL, "piece_no", "key")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("messages"),
            F.sum(F.col("trip_count").cast("decimal(28,0)")).alias("total_demand"),
            F.max_by("pickup_hour", "msg_offset").alias("last_hour"),
        )
    )

    across_ranges_window = Window.orderBy(RANGE_COL)
    new_run_count = (
        F.col("pieces")
        - 1
        + _change_flag(F.col("first_key"), F.lag("last_key").over(across_ranges_window))
    )
    range_shifts = (
        partial_runs.groupBy(RANGE_COL)
        .agg(
            F.count("*").alias("pieces"),
            F.min_by("key", "piece_no").alias("first_key"),
            F.max_by("key", "piece_no").alias("last_key"),
        )
        .withColumn("opened", new_run_count)
        .select(
            RANGE_COL,
            (F.sum("opened").over(across_ranges_window) - F.col("pieces")).alias(
                "shift"
            ),
            F.sum("opened").over(Window.partitionBy()).alias("open_window"),
        )
    )
    # ``range_shifts`` has one row per range, so it is safe to broadcast.
    return (
        partial_runs.join(F.broadcast(range_shifts), RANGE_COL)
        .withColumn("window_no", F.col("piece_no") + F.col("shift"))
        .filter(F.col("window_no") < F.col("open_window"))
        .groupBy(
            "window_no",
            F.expr("key DIV 100").alias("week_year"),
            F.expr("key % 100").alias("week_number"),
        )
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            F.sum("total_demand").try_cast("bigint").alias("total_demand"),
            F.max_by("last_hour", "last_offset").alias("last_hour"),
        )
    )


def _change_flag(value: Column, previous: Column) -> Column:
    return (~value.eqNullSafe(previous)).cast("int")


def _count_weekly_corrections(valid_messages: DataFrame) -> DataFrame:
    """Count, per week, the messages that change the previous count for their zone and hour. Safe for hot keys."""
    partitioned = partition_by_range(
        valid_messages.select(*ZONE_HOUR_KEY, "msg_offset", "trip_count"),
        [*ZONE_HOUR_KEY, "msg_offset"],
    )
    with_previous = with_preceding_aggregates(
        partitioned,
        ZONE_HOUR_KEY,
        maxima={"previous": F.struct("msg_offset", "trip_count")},
    )
    return (
        with_previous.filter(F.col("trip_count") != F.col("previous.trip_count"))
        .groupBy(clock.week_start("pickup_hour").alias("week_start"))
        .agg(F.count("*").alias("corrections"))
    )
