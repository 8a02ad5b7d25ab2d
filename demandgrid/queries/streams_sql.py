"""DuckDB SQL for the output of the streaming jobs after all input has been processed."""

from demandgrid.queries.counts_sql import WITH_LATENESS
from demandgrid.queries.drift_sql import (
    HOURLY_STATS,
    hourly_stats_sql,
    weekly_verdicts_sql,
)
from demandgrid.queries.inputs_sql import (
    ACCEPTED_REQUESTS,
    DECODED,
    VALID_MESSAGES,
    HISTORY,
    LATEST_MESSAGES,
    TRAILING_COLUMNS,
    VALIDATED,
    trailing_features_by_time_sql,
)
from demandgrid.queries.serving_sql import LIVE_FORECASTS
from demandgrid.queries.trips_sql import COMBINED_HOURLY_COUNTS

STORE_ENTRIES = f"SELECT zone_id, pickup_hour, trip_count, msg_offset, received_at AS written_at FROM ({LATEST_MESSAGES})"

ARCHIVE_BY_DAY = f"""
    SELECT received_at::DATE AS received_day, status, count(*) AS messages, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes
    FROM ({DECODED}) GROUP BY ALL
"""

CLOSED_WEEK_TOTALS = f"""
    SELECT week_start, sum(messages)::BIGINT AS messages, count(*) AS hour_count,
           sum(total_demand)::BIGINT AS total_demand, max(total_demand) AS peak_hour_demand,
           max(pickup_hour) AS last_hour
    FROM ({HOURLY_STATS}) GROUP BY week_start QUALIFY week_start < max(week_start) OVER ()
"""

_NEXT_HOURS = f"SELECT zone_id, max(pickup_hour) + INTERVAL 1 HOUR AS pickup_hour FROM ({HISTORY}) GROUP BY zone_id"

NEXT_HOUR_FEATURES = f"""
    SELECT zone_id, pickup_hour AS next_hour, known_hours, {TRAILING_COLUMNS} FROM ({trailing_features_by_time_sql(_NEXT_HOURS)})
"""

HOURLY_TRIP_COUNTS = (
    f"SELECT zone_id, pickup_hour, trip_count FROM ({COMBINED_HOURLY_COUNTS})"
)

_ON_TIME_MESSAGES = f"SELECT * FROM ({WITH_LATENESS}) WHERE NOT is_late"

CLOSED_WEEK_VERDICTS = f"""
    SELECT week_start, closed_by, messages, max_score, drifted_count, drift_counter, retrain,
           if(retrain, last_hour, NULL) AS trigger_time
    FROM (
        SELECT week_start, count(*) AS messages, max(pickup_hour) AS last_hour,
               lead(min(msg_offset)) OVER (ORDER BY week_start) AS closed_by
        FROM ({_ON_TIME_MESSAGES}) GROUP BY week_start
    ) JOIN ({weekly_verdicts_sql(hourly_stats_sql(_ON_TIME_MESSAGES))}) ON period = week_start
    WHERE closed_by IS NOT NULL
"""

LIVE_RESPONSES = f"""
    SELECT request_id, if(status = 'ok' AND model_version IS NULL, 'no_model', status) AS status, zone_id, pickup_hour,
           predicted_demand, model_version::VARCHAR AS model_version
    FROM ({VALIDATED}) LEFT JOIN ({LIVE_FORECASTS}) USING (request_id)
"""

REQUEST_ACTUALS = f"""
    SELECT request_id, msg_offset, zone_id, pickup_hour, trip_count,
           floor((epoch_us(sent.received_at) - epoch_us(asked.received_at)) / 1e6)::BIGINT AS wait_s
    FROM ({ACCEPTED_REQUESTS}) AS asked JOIN ({VALID_MESSAGES}) AS sent USING (zone_id, pickup_hour)
    WHERE sent.received_at BETWEEN asked.received_at - INTERVAL 192 HOUR AND asked.received_at + INTERVAL 192 HOUR
"""
