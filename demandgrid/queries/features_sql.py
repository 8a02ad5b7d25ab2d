"""DuckDB SQL for the queries that build and validate features."""

from demandgrid.queries.inputs_sql import (
    HISTORY,
    MATRIX,
    MERGED,
    PROFILE,
    STORED_COUNTS,
    TRAILING_COLUMNS,
    TRAIN_ROWS,
    features_sql,
    training_matrix_sql,
    trailing_features_by_time_sql,
    trailing_features_by_row_sql,
)

PANEL_SLICES = f"""
    WITH numbered AS (SELECT row_number() OVER (ORDER BY pickup_hour, zone_id) - 1 AS row_no, * FROM ({STORED_COUNTS}))
    SELECT 'head' AS slice_name, * FROM numbered WHERE row_no < 5
    UNION ALL SELECT 'tail', * FROM numbered WHERE row_no >= (SELECT count(*) FROM numbered) - 5
    UNION ALL SELECT 'range', * FROM numbered WHERE row_no >= 13500 AND row_no < 135510
"""

HISTORY_GAPS = f"""
    SELECT zone_id, previous + INTERVAL 1 HOUR AS gap_start, pickup_hour - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', previous, pickup_hour) - 1 AS missing_hours
    FROM (SELECT *, lag(pickup_hour) OVER (PARTITION BY zone_id ORDER BY pickup_hour) AS previous FROM ({HISTORY}))
    WHERE missing_hours > 0
"""

FEATURE_TABLE = features_sql(STORED_COUNTS)

REFRESHED_FEATURES = f"""
    WITH affected AS (
        SELECT zone_id, pickup_hour FROM ({MERGED})
        QUALIFY bool_or(merge_action IN ('inserted', 'updated'))
                OVER (PARTITION BY zone_id ORDER BY pickup_hour ROWS 168 PRECEDING)
    )
    SELECT zone_id, pickup_hour, trip_count, {TRAILING_COLUMNS}, coalesce(change_kind, 'insert') AS change_kind
    FROM ({features_sql(HISTORY)}) JOIN affected USING (zone_id, pickup_hour)
    LEFT JOIN (SELECT zone_id, pickup_hour, 'update' AS change_kind FROM ({FEATURE_TABLE})) USING (zone_id, pickup_hour)
"""

WARMUP_FEATURES = f"""
    SELECT zone_id, pickup_hour, trip_count, lag_1h, lag_24h, lag_168h,
           rolling_mean_3h, rolling_mean_24h, rolling_mean_168h,
           if(earlier_rows >= 24, rolling_std_24h, NULL) AS rolling_std_24h,
           if(earlier_rows >= 168, rolling_std_168h, NULL) AS rolling_std_168h,
           if(earlier_rows >= 3, rolling_mean_3h, NULL) AS full_mean_3h,
           if(earlier_rows >= 24, rolling_mean_24h, NULL) AS full_mean_24h,
           if(earlier_rows >= 168, rolling_mean_168h, NULL) AS full_mean_168h
    FROM ({trailing_features_by_row_sql(STORED_COUNTS)})
"""

CYCLIC_FEATURE_TABLE = f"""
    SELECT zone_id, pickup_hour, trip_count, hour_of_day, isodow(pickup_hour) AS day_of_week, month,
           round(sin(2 * pi() * hour_of_day / 24), 6) + 0 AS hour_sin,
           round(cos(2 * pi() * hour_of_day / 24), 6) + 0 AS hour_cos,
           round(sin(2 * pi() * isodow(pickup_hour) / 7), 6) + 0 AS dow_sin,
           round(cos(2 * pi() * isodow(pickup_hour) / 7), 6) + 0 AS dow_cos,
           {TRAILING_COLUMNS}
    FROM ({FEATURE_TABLE})
"""

_FILLED_HISTORY = f"""
    SELECT zone_id, pickup_hour, coalesce(history.trip_count, 0) AS trip_count, history.trip_count IS NULL AS is_filled
    FROM (
        SELECT zone_id, unnest(generate_series(min(pickup_hour), max(pickup_hour), INTERVAL 1 HOUR)) AS pickup_hour
        FROM ({HISTORY}) GROUP BY zone_id
    ) LEFT JOIN ({HISTORY}) AS history USING (zone_id, pickup_hour)
"""

GAP_FILLED_FEATURES = f"""
    SELECT zone_id, pickup_hour, trip_count, is_filled, {TRAILING_COLUMNS}
    FROM ({trailing_features_by_row_sql(_FILLED_HISTORY)}) WHERE earlier_rows >= 168
"""

ZONE_HOUR_PROFILE = PROFILE

TRAINING_MATRIX = MATRIX

RETRAINING_MATRIX = training_matrix_sql(
    f"SELECT * FROM ({HISTORY}) WHERE pickup_hour <= TIMESTAMP '2025-08-17 23:00:00'",
    "2025-07-18 23:00:00",
)

ZONE_CODES = f"""
    WITH seen AS (SELECT zone_id, row_number() OVER (ORDER BY zone_id) - 1 AS code FROM ({TRAIN_ROWS}) GROUP BY zone_id)
    SELECT zone_id, coalesce(code, (SELECT count(*) FROM seen)) AS zone_code, code IS NOT NULL AS is_seen
    FROM (SELECT zone_id FROM zones UNION SELECT zone_id FROM zone_counts) LEFT JOIN seen USING (zone_id)
"""

_FEATURE_CONSTRAINTS = {
    "hour_of_day": "BETWEEN 0 AND 23",
    "day_of_week": "BETWEEN 0 AND 6",
    "month": "BETWEEN 1 AND 12",
    "is_weekend": "IN (true, false)",
    "is_rush_hour": "IN (true, false)",
    **dict.fromkeys([*TRAILING_COLUMNS.split(", "), "zone_hour_avg"], ">= 0"),
    "zone_id": "IN (SELECT zone_id FROM zones)",
}

FEATURE_VIOLATIONS = f"""
    WITH checked AS MATERIALIZED (FROM ({features_sql(HISTORY)}) LEFT JOIN ({PROFILE}) USING (zone_id, hour_of_day))
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(*) AS checked_rows, count(*) - count({feature}) AS null_count,
           count({feature}) FILTER (NOT {feature} {constraint}) AS out_of_range
    FROM checked
    """ for feature, constraint in _FEATURE_CONSTRAINTS.items()
)

TRAINING_SERVING_SKEW = f"""
    WITH by_rows AS MATERIALIZED ({features_sql(HISTORY)}), by_time AS MATERIALIZED ({trailing_features_by_time_sql("FROM by_rows")})
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(*) AS compared_rows, count(*) FILTER (gap > 1e-6) AS differing_rows,
           avg(if(gap > 1e-6, gap, 0)) AS mean_abs_diff, max(if(gap > 1e-6, gap, 0)) AS max_abs_diff
    FROM (SELECT abs(by_rows.{feature} - by_time.{feature}) AS gap FROM by_rows JOIN by_time USING (zone_id, pickup_hour))
    """ for feature in TRAILING_COLUMNS.split(", ")
)
