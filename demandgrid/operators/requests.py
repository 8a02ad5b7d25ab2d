"""Validate forecast requests and join them to trip counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.strict_json import (
    IntegerField,
    TimestampField,
    parse_json_fields,
)
from demandgrid.operators.history import store_key
from demandgrid.operators.joins import join_salted, join_skewed
from demandgrid.operators.messages import OK
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import RETENTION

_JSON_FIELDS = [
    IntegerField("zone_id", or_digits=True),
    TimestampField(
        "pickup_hour",
        pattern=r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?",
        usual_form=r'"[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d"',
    ),
]


def validate_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Parse each request's ``body`` into ``status``, ``zone_id``, ``pickup_time`` and ``pickup_hour``.

    The status is ``ok`` or the first failed check: ``bad_json``, ``bad_zone`` or ``bad_time``. The parsed
    fields are null unless it is ``ok``. The zone must exist in ``zones`` and be an integer or a string of
    digits. Timestamps have second precision, and any UTC offset is dropped without conversion.
    """
    declared_zones = zones.select("zone_id", F.lit(True).alias("is_declared"))
    parsed = parse_json_fields(requests, "body", _JSON_FIELDS).join(
        declared_zones, "zone_id", "left"
    )
    pickup_time = F.col("pickup_hour")
    status = (
        F.when(~F.col("is_object"), "bad_json")
        .when(F.col("is_declared").isNull(), "bad_zone")
        .when(pickup_time.isNull(), "bad_time")
        .otherwise(OK)
    )
    fields = {
        "zone_id": F.col("zone_id"),
        "pickup_time": pickup_time,
        "pickup_hour": clock.hour_start(pickup_time),
    }
    return parsed.select(
        "request_id",
        "received_at",
        status.alias("status"),
        *(F.when(status == OK, value).alias(name) for name, value in fields.items()),
    )


def filter_accepted_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status") == OK).drop("status")


def look_up_counts(accepted: DataFrame, demand: DataFrame) -> DataFrame:
    """Look up the trip count for each request's exact zone and time, or 0 with ``is_found`` false if unmatched."""
    stored_counts = demand.select(
        "zone_id", F.col("pickup_hour").alias("pickup_time"), "trip_count"
    )
    return join_skewed(
        accepted, stored_counts, ["zone_id", "pickup_time"], "left"
    ).select(
        "request_id",
        store_key("pickup_time").alias("store_key"),
        F.col("trip_count").isNotNull().alias("is_found"),
        F.coalesce(F.col("trip_count").cast("double"), F.lit(0.0)).alias("trip_count"),
    )


def join_requests_to_counts(
    accepted: DataFrame, valid_messages: DataFrame, tolerance: timedelta = RETENTION
) -> DataFrame:
    """Join each request to the messages for its zone and hour received at most ``tolerance`` before or after it."""
    requests = accepted.select(
        "request_id", *ZONE_HOUR_KEY, F.col("received_at").alias("asked_at")
    )
    is_within_tolerance = F.col("received_at").between(
        F.col("asked_at") - F.lit(tolerance), F.col("asked_at") + F.lit(tolerance)
    )
    wait_seconds = clock.seconds_between("asked_at", "received_at")
    joined = join_salted(
        requests, valid_messages, ZONE_HOUR_KEY, is_within_tolerance, "request_id"
    )
    return joined.select(
        "request_id",
        "msg_offset",
        *ZONE_HOUR_KEY,
        "trip_count",
        wait_seconds.alias("wait_s"),
    )
