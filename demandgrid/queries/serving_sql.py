"""DuckDB SQL for the queries on forecast requests and responses."""

from demandgrid.queries.inputs_sql import (
    ACCEPTED_REQUESTS,
    CALENDAR_FEATURES,
    VALID_MESSAGES,
    HISTORY,
    LATEST_VERSION,
    PROFILE,
    TRAILING_COLUMNS,
    TRAILING_AGGREGATES,
    VALIDATED,
    error_metrics_sql,
    explode_lookback_sql,
    predictions_sql,
    trailing_features_by_time_sql,
    live_version_sql,
)

VALIDATED_REQUESTS = f"""
    SELECT request_id, status, zone_id, pickup_time, pickup_hour
    FROM ({VALIDATED}) LEFT JOIN ({ACCEPTED_REQUESTS}) USING (request_id)
"""

EXACT_COUNTS = f"""
    SELECT request_id, 'zone:' || zone_id || ':' || strftime(pickup_time, '%Y-%m-%dT%H:%M:%S') AS store_key,
           held IS NOT NULL AS is_found, coalesce(held, 0)::DOUBLE AS trip_count
    FROM ({ACCEPTED_REQUESTS})
    LEFT JOIN (SELECT zone_id, pickup_hour AS pickup_time, trip_count AS held FROM ({HISTORY}))
    USING (zone_id, pickup_time)
"""


def _model_inputs_sql(trailing_features_query: str) -> str:
    return f"""
        SELECT request_id, received_at, zone_id, pickup_hour, hour_of_day, day_of_week, month, is_weekend, is_rush_hour,
               {TRAILING_COLUMNS}, coalesce(zone_hour_avg, 0) AS zone_hour_avg
        FROM (SELECT *, {CALENDAR_FEATURES} FROM ({trailing_features_query})) LEFT JOIN ({PROFILE}) USING (zone_id, hour_of_day)
    """


def _forecasts_sql(inputs_query: str, version_expr: str) -> str:
    predictions_query = predictions_sql(
        f"SELECT *, {version_expr} AS model_version FROM ({inputs_query})"
    )
    return f"""
        SELECT request_id, received_at, zone_id, pickup_hour, model_version,
               if(hundredths % 2 = 0.5, floor(hundredths), round(hundredths)) / 100 AS predicted_demand
        FROM (SELECT *, greatest(prediction, 0) * 100 AS hundredths FROM ({predictions_query}))
    """


_FINAL_INPUTS = _model_inputs_sql(
    f"FROM ({ACCEPTED_REQUESTS}) JOIN ({trailing_features_by_time_sql(ACCEPTED_REQUESTS)}) USING (zone_id, pickup_hour)"
)

REQUEST_FEATURES = f"SELECT * EXCLUDE (received_at) FROM ({_FINAL_INPUTS})"

_POINT_IN_TIME_INPUTS = f"""
    WITH writes AS (
        SELECT zone_id, pickup_hour AS earlier_hour, trip_count, msg_offset, received_at AS written_at FROM ({VALID_MESSAGES})
        UNION ALL SELECT zone_id, pickup_hour, trip_count, NULL, TIMESTAMP '2025-07-01' FROM zone_counts
    ),
    lookups AS ({explode_lookback_sql(ACCEPTED_REQUESTS)}),
    winners AS (
        SELECT request_id, hours_back, if(received_at < written_at + INTERVAL 192 HOUR, trip_count, NULL) AS known
        FROM lookups JOIN writes USING (zone_id, earlier_hour) WHERE written_at <= received_at
        QUALIFY row_number() OVER (PARTITION BY request_id, hours_back ORDER BY msg_offset DESC NULLS LAST) = 1
    )
    SELECT request_id, received_at, zone_id, pickup_hour, count(known) AS known_hours, {TRAILING_AGGREGATES}
    FROM (SELECT *, coalesce(known, 0) AS seen FROM lookups LEFT JOIN winners USING (request_id, hours_back))
    GROUP BY ALL
"""

FEATURES_AS_RECEIVED = f"SELECT * EXCLUDE (received_at) FROM ({_POINT_IN_TIME_INPUTS})"

LATEST_MODEL_FORECASTS = f"""
    SELECT request_id, zone_id, pickup_hour, predicted_demand, model_version::VARCHAR AS model_version
    FROM ({_forecasts_sql(_FINAL_INPUTS, LATEST_VERSION)})
"""

LIVE_FORECASTS = _forecasts_sql(_FINAL_INPUTS, live_version_sql("received_at"))

SERVED_ACCURACY = f"""
    SELECT model_version,
           CASE WHEN ahead < 0 THEN 'past' WHEN ahead = 0 THEN 'current' WHEN ahead = 1 THEN 'next'
                ELSE 'later' END AS horizon,
           count(*) AS requests, count(trip_count) AS matched, {error_metrics_sql("predicted_demand")}
    FROM (
        SELECT *, date_diff('hour', date_trunc('hour', received_at), pickup_hour) AS ahead
        FROM ({_forecasts_sql(_model_inputs_sql(_POINT_IN_TIME_INPUTS), live_version_sql("received_at"))})
    ) LEFT JOIN ({HISTORY}) USING (zone_id, pickup_hour)
    GROUP BY ALL
"""
