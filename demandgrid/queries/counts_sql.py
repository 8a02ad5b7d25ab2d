"""DuckDB SQL for the queries on count messages and the online store they populate."""

from demandgrid.queries.inputs_sql import (
    DECODED,
    VALID_MESSAGES,
    LATEST_MESSAGES,
    MERGED,
    WEEK_START,
)

PUBLISHED_MESSAGES = """
    SELECT row_number() OVER (ORDER BY pickup_hour, zone_id) AS send_no,
           json_object(
               'zone_id', zone_id, 'pickup_hour', strftime(pickup_hour, '%Y-%m-%dT%H:%M:%S'), 'trip_count', trip_count
           )::VARCHAR AS payload
    FROM zone_counts
"""

DECODED_MESSAGES = (
    f"SELECT msg_offset, status, zone_id, pickup_hour, trip_count FROM ({DECODED})"
)

MERGED_HISTORY = MERGED

SEEDED_STORE = f"""
    SELECT 'zone:' || zone_id || ':' || strftime(pickup_hour, '%Y-%m-%dT%H:%M:%S') AS store_key, zone_id, pickup_hour,
           coalesce(loaded.trip_count, sent.trip_count) AS trip_count,
           CASE WHEN msg_offset IS NULL THEN 'loaded' WHEN loaded.trip_count IS NULL THEN 'stream'
                ELSE 'replaced' END AS origin
    FROM zone_counts AS loaded FULL JOIN ({LATEST_MESSAGES}) AS sent USING (zone_id, pickup_hour)
"""

LIVE_ENTRIES = f"""
    SELECT zone_id, pickup_hour, trip_count, received_at AS written_at, received_at + INTERVAL 192 HOUR AS expires_at
    FROM ({LATEST_MESSAGES}) WHERE expires_at > (SELECT max(received_at) FROM count_messages)
"""

WITH_LATENESS = f"""
    SELECT *, week_start < max(week_start) OVER (ORDER BY msg_offset) AS is_late
    FROM (SELECT *, {WEEK_START} AS week_start FROM ({VALID_MESSAGES}))
"""

DELIVERY_AUDIT = f"""
    SELECT week_start, count(*) AS messages, count(*) FILTER (previous IS NULL) AS first_writes,
           count(*) FILTER (trip_count = previous) AS repeats, count(*) FILTER (trip_count <> previous) AS corrections,
           count(*) FILTER (is_late) AS late_messages, max(delay) AS max_delay_s, avg(delay) AS mean_delay_s
    FROM (
        SELECT *, lag(trip_count) OVER (PARTITION BY zone_id, pickup_hour ORDER BY msg_offset) AS previous,
               floor((epoch_us(received_at) - epoch_us(pickup_hour)) / 1e6)::BIGINT - 3600 AS delay
        FROM ({WITH_LATENESS})
    ) GROUP BY ALL
"""

ARRIVAL_WINDOWS = f"""
    WITH keyed AS (SELECT *, year(pickup_hour) AS week_year, week(pickup_hour) AS week_number FROM ({VALID_MESSAGES})),
    cut AS (
        SELECT *, [week_year, week_number] IS DISTINCT FROM lag([week_year, week_number]) OVER arrival AS opens
        FROM keyed WINDOW arrival AS (ORDER BY msg_offset)
    ),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (ORDER BY msg_offset) AS window_no FROM cut)
    SELECT window_no, week_year, week_number, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) AS messages, sum(trip_count)::BIGINT AS total_demand, arg_max(pickup_hour, msg_offset) AS last_hour
    FROM numbered WHERE window_no < (SELECT max(window_no) FROM numbered) GROUP BY ALL
"""
