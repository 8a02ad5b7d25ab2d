"""DuckDB SQL for the forecast evaluation queries."""

from demandgrid.queries.inputs_sql import (
    UNNEST_VERSIONS,
    HISTORY,
    MATRIX,
    LATEST_VERSION,
    PROFILE,
    STREAMED_FEATURES,
    VALIDATION_ROWS,
    WEEK_START,
    error_metrics_sql,
    features_sql,
    tree_leaves_sql,
    predictions_sql,
    live_version_sql,
)

NAIVE_ERRORS = " UNION ALL ".join(f"""
    SELECT '{lag_col}' AS forecast, count(*) AS row_count, count(*) FILTER (trip_count <> 0) AS nonzero_rows,
           {error_metrics_sql(lag_col)}
    FROM ({VALIDATION_ROWS})
    """ for lag_col in ("lag_1h", "lag_24h", "lag_168h"))

NAIVE_BACKTEST = f"""
    WITH months AS (
        SELECT zone_id, date_trunc('month', pickup_hour)::TIMESTAMP AS month_start, count(*) AS row_count,
               sqrt(avg(pow(lag_1h - trip_count, 2))) AS rmse_1h, sqrt(avg(pow(lag_24h - trip_count, 2))) AS rmse_24h,
               sqrt(avg(pow(lag_168h - trip_count, 2))) AS rmse_168h,
               [sum((lag_1h::HUGEINT - trip_count) * (lag_1h::HUGEINT - trip_count)),
                sum((lag_24h::HUGEINT - trip_count) * (lag_24h::HUGEINT - trip_count)),
                sum((lag_168h::HUGEINT - trip_count) * (lag_168h::HUGEINT - trip_count))] AS squares
        FROM ({features_sql(HISTORY)}) GROUP BY ALL
    ),
    ranked AS (
        SELECT * EXCLUDE (squares), [1, 24, 168][list_position(squares, list_min(squares))]::BIGINT AS best_lag
        FROM months
    )
    SELECT *, CASE chosen_lag WHEN 1 THEN rmse_1h WHEN 24 THEN rmse_24h WHEN 168 THEN rmse_168h END AS chosen_rmse
    FROM (SELECT *, lag(best_lag) OVER (PARTITION BY zone_id ORDER BY month_start) AS chosen_lag FROM ranked)
"""

_SCORED_VALIDATION_ROWS = predictions_sql(
    f"SELECT *, {LATEST_VERSION} AS model_version FROM ({VALIDATION_ROWS})"
)

VALIDATION_PREDICTIONS = f"SELECT zone_id, pickup_hour, trip_count, model_version, prediction FROM ({_SCORED_VALIDATION_ROWS})"

FIRST_VALIDATION_WEEK = f"""
    SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY pickup_hour) AS hour_no, pickup_hour, trip_count,
           prediction, is_rush_hour
    FROM ({_SCORED_VALIDATION_ROWS}) QUALIFY hour_no <= 168
"""

ERROR_BREAKDOWN = f"""
    SELECT ['zone_hour', 'zone', 'hour', 'all'][grouping(zone_id, hour_of_day) + 1] AS group_level,
           zone_id, hour_of_day, count(*) AS row_count,
           avg(prediction - trip_count) AS bias, avg(abs(prediction - trip_count)) AS mae,
           sqrt(avg(pow(prediction - trip_count, 2))) AS rmse, sqrt(avg(pow(lag_168h - trip_count, 2))) AS naive_rmse
    FROM ({_SCORED_VALIDATION_ROWS}) GROUP BY CUBE (zone_id, hour_of_day) HAVING count(*) > 0
"""

VERSION_ERRORS = f"""
    SELECT model_version, split, count(*) AS row_count, {error_metrics_sql("prediction")}
    FROM ({predictions_sql(f"SELECT *, {UNNEST_VERSIONS} AS model_version FROM ({MATRIX})")}) GROUP BY ALL
"""

EARLY_STOPPING_CURVES = f"""
    WITH rounds AS (
        SELECT model_version, row_number() OVER in_order AS round_no,
               base_score + sum(leaf) OVER in_order - trip_count AS miss
        FROM ({tree_leaves_sql(f"SELECT *, {UNNEST_VERSIONS} AS model_version FROM ({VALIDATION_ROWS})")})
        WINDOW in_order AS (PARTITION BY case_no ORDER BY tree_no)
    ),
    curves AS (SELECT model_version, round_no, sqrt(avg(miss * miss)) AS val_rmse FROM rounds GROUP BY ALL),
    ranked AS (
        SELECT *, arg_min(round_no, (val_rmse, round_no)) OVER so_far AS best_round
        FROM curves WINDOW so_far AS (PARTITION BY model_version ORDER BY round_no)
    ),
    reached AS (
        FROM ranked QUALIFY round_no <= coalesce(min(round_no) FILTER (round_no - best_round = 50)
                                                 OVER (PARTITION BY model_version), round_no)
    )
    SELECT *, round_no = arg_max(best_round, round_no) OVER (PARTITION BY model_version) AS is_kept FROM reached
"""

SPLIT_COUNTS = """
    SELECT model_version, feature, count(*) AS split_count, count(DISTINCT tree_no) AS tree_count,
           count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share,
           row_number() OVER (PARTITION BY model_version ORDER BY count(*) DESC, feature) AS importance_rank
    FROM (SELECT model_version, unnest(nodes, recursive := true) FROM served_models)
    WHERE feature IS NOT NULL GROUP BY model_version, feature
"""

_STREAMED_ROWS_BY_VERSION = f"""
    SELECT *, {WEEK_START} AS week_start, {UNNEST_VERSIONS} AS model_version
    FROM ({STREAMED_FEATURES}) LEFT JOIN ({PROFILE}) USING (zone_id, hour_of_day)
"""

WEEKLY_ERRORS = f"""
    SELECT *, model_version IS NOT DISTINCT FROM {live_version_sql("week_start")} AS is_live
    FROM (
        SELECT week_start, model_version, count(*) AS row_count, sqrt(avg(pow(prediction - trip_count, 2))) AS rmse,
               avg(abs(prediction - trip_count)) AS mae, sqrt(avg(pow(lag_168h - trip_count, 2))) AS naive_rmse
        FROM ({predictions_sql(_STREAMED_ROWS_BY_VERSION)}) GROUP BY ALL
    )
"""
