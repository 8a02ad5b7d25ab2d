"""DDL schemas for the tables that the jobs read and write."""

from __future__ import annotations

from demandgrid.settings import FeatureSettings

# Composite key shared by all hourly demand tables.
ZONE_HOUR_KEY = ["zone_id", "pickup_hour"]

ZONES = "zone_id bigint, zone_name string"

TRIP_FIELDS = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, pulocationid bigint, "
    "trip_distance double, passenger_count bigint, fare_amount double, total_amount double"
)
TRIPS = f"source_file string, {TRIP_FIELDS}, payment_type bigint"

DEMAND = "zone_id bigint, pickup_hour timestamp_ntz, trip_count bigint"
HISTORY = f"{DEMAND}, msg_offset bigint, merge_action string"

MESSAGES = "msg_offset bigint, received_at timestamp_ntz, payload string"
VALID_MESSAGES = f"msg_offset bigint, received_at timestamp_ntz, {DEMAND}"

REQUESTS = "request_id bigint, received_at timestamp_ntz, body string"
RESPONSES = (
    "request_id bigint, status string, zone_id bigint, pickup_hour timestamp_ntz, "
    "predicted_demand double, model_version string"
)

PROFILE = "zone_id bigint, hour_of_day bigint, train_rows bigint, zone_hour_avg double"
BASELINE = "pickup_hour timestamp_ntz, total_demand bigint, avg_demand double, std_demand double, peak_demand bigint"
DRIFT_REPORT = "week_start timestamp_ntz, column_name string, hours_used bigint, distance double, score double, drifted boolean"

RUNS = (
    "run_id string, model_name string, run_name string, start_time timestamp_ntz, "
    "tags map<string,string>, params map<string,string>, metrics map<string,double>"
)
VERSIONS = "model_name string, model_version bigint, run_id string, registered_at timestamp_ntz"
SERVED_MODELS = (
    "model_version bigint, registered_at timestamp_ntz, base_score double, "
    "nodes array<struct<tree_no:int,node_no:int,feature:string,threshold:double,leaf:double>>"
)


def feature_table_schema(settings: FeatureSettings) -> str:
    """Return the DDL schema for demand with calendar, lag and rolling features."""
    feature_types = settings.calendar_types | dict.fromkeys(
        settings.trailing_columns, "double"
    )
    return ", ".join(
        [DEMAND, *(f"{name} {dtype}" for name, dtype in feature_types.items())]
    )
