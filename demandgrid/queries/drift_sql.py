"""DuckDB SQL for the drift queries."""

from demandgrid.queries.features_sql import RETRAINING_MATRIX
from demandgrid.queries.inputs_sql import (
    VALID_MESSAGES,
    HISTORY,
    STREAMED_FEATURES,
    TRAILING_COLUMNS,
    TRAIN_ROWS,
    WEEK_START,
)

_MONITORED_COLUMNS = ["total_demand", "avg_demand", "std_demand", "peak_demand"]
_MONITORED_FEATURES = ["trip_count", *TRAILING_COLUMNS.split(", ")]

_HOURLY_AGGREGATES = """
    sum(trip_count)::BIGINT AS total_demand, avg(trip_count) AS avg_demand,
    stddev_samp(trip_count) AS std_demand, max(trip_count) AS peak_demand
"""


def hourly_stats_sql(messages_query: str) -> str:
    return f"""
        SELECT pickup_hour, {WEEK_START} AS week_start, count(*) AS messages, {_HOURLY_AGGREGATES}
        FROM ({messages_query}) GROUP BY pickup_hour
    """


def _unpivot_sql(columns: list[str]) -> str:
    return (
        f"unnest({columns}) AS subject, unnest([{', '.join(columns)}]::DOUBLE[]) AS x"
    )


def _drift_scores_sql(baseline_query: str, samples_query: str) -> str:
    """Return SQL that scores drift in ``x`` by Wasserstein distance, per ``subject`` and sample ``period``."""
    return f"""
        WITH baseline AS MATERIALIZED (FROM ({baseline_query}) WHERE x IS NOT NULL),
        samples AS MATERIALIZED ({samples_query}),
        sizes AS (SELECT subject, period, count(x) AS size FROM samples GROUP BY ALL),
        steps AS (
            SELECT subject, period, x, 1 / count(*) OVER (PARTITION BY subject, period) AS step
            FROM baseline JOIN sizes USING (subject)
            UNION ALL
            SELECT subject, period, x, -1 / size FROM samples JOIN sizes USING (subject, period) WHERE x IS NOT NULL
        ),
        strips AS (
            SELECT subject, period, abs(sum(step) OVER upwards) * (lead(x, 1, x) OVER upwards - x) AS area
            FROM steps WINDOW upwards AS (PARTITION BY subject, period ORDER BY x)
        )
        SELECT subject, period, size, if(size > 0 AND baseline_std IS NOT NULL, area, NULL) AS distance,
               distance / greatest(baseline_std, 0.001) AS score, coalesce(score > 0.1, false) AS drifted
        FROM sizes
        LEFT JOIN (SELECT subject, period, sum(area) AS area FROM strips GROUP BY ALL) USING (subject, period)
        LEFT JOIN (SELECT subject, stddev_pop(x) AS baseline_std FROM baseline GROUP BY ALL) USING (subject)
    """


def _with_drift_counters(results_query: str) -> str:
    """Return SQL that adds counters and a retrain flag from ``is_drifted``, per ``monitor`` in ``period`` order."""
    return f"""
        WITH RECURSIVE verdicts AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY monitor ORDER BY period) AS turn FROM ({results_query})
        ),
        counters(monitor, turn, drift_counter, calm_counter, retrain) AS (
            SELECT DISTINCT monitor, 0::BIGINT, 0::BIGINT, 0::BIGINT, false FROM verdicts
            UNION ALL
            SELECT verdicts.monitor, verdicts.turn,
                   CASE WHEN is_drifted AND drift_counter = 2 THEN 0 WHEN is_drifted THEN drift_counter + 1
                        WHEN calm_counter >= 1 THEN 0 ELSE drift_counter END,
                   if(is_drifted, 0, calm_counter + 1),
                   is_drifted AND drift_counter = 2
            FROM counters JOIN verdicts ON verdicts.monitor = counters.monitor AND verdicts.turn = counters.turn + 1
        )
        SELECT * FROM verdicts JOIN counters USING (monitor, turn)
    """


BASELINE = f"SELECT pickup_hour, {_HOURLY_AGGREGATES} FROM ({TRAIN_ROWS}) GROUP BY ALL"

BASELINE_SNAPSHOTS = f"""
    SELECT 'original' AS snapshot, * FROM ({BASELINE})
    UNION ALL
    SELECT 'current', pickup_hour, {_HOURLY_AGGREGATES} FROM ({RETRAINING_MATRIX}) WHERE split = 'train' GROUP BY pickup_hour
"""

HOURLY_STATS = hourly_stats_sql(VALID_MESSAGES)


def _column_scores_sql(stats_query: str, window_kind: str = "week") -> str:
    unpivot_expr = _unpivot_sql(_MONITORED_COLUMNS)
    period_expr = f"date_trunc('{window_kind}', pickup_hour)::TIMESTAMP AS period"
    return _drift_scores_sql(
        f"SELECT {unpivot_expr} FROM ({BASELINE})",
        f"SELECT {period_expr}, {unpivot_expr} FROM ({stats_query})",
    )


def weekly_verdicts_sql(stats_query: str) -> str:
    return _with_drift_counters(f"""
        SELECT 0 AS monitor, period, max(score) AS max_score, count(*) FILTER (drifted) AS drifted_count,
               coalesce(string_agg(subject, ',' ORDER BY subject) FILTER (drifted), '') AS drifted_columns,
               drifted_count > 2 AS is_drifted
        FROM ({_column_scores_sql(stats_query)}) GROUP BY period
        """)


WEEKLY_SCORES = f"""
    SELECT period AS week_start, subject AS column_name, size AS hours_used, distance, score, drifted
    FROM ({_column_scores_sql(HOURLY_STATS)})
"""

WEEKLY_VERDICTS = f"""
    SELECT period AS week_start, drifted_count, drifted_columns, drifted_count / 4 AS drift_share, is_drifted,
           drift_counter, calm_counter, retrain
    FROM ({weekly_verdicts_sql(HOURLY_STATS)})
"""

_UNNEST_THRESHOLDS = "unnest([0.05, 0.1, 0.2, 0.3]::DOUBLE[]) AS monitor"


def _threshold_sweep_sql(window_kind: str) -> str:
    results_query = f"""
        SELECT monitor, period, count(*) FILTER (score > monitor) > 2 AS is_drifted
        FROM (SELECT *, {_UNNEST_THRESHOLDS} FROM ({_column_scores_sql(HOURLY_STATS, window_kind)})) GROUP BY ALL
    """
    return f"""
        SELECT '{window_kind}' AS window_kind, monitor AS threshold, count(period) AS window_count,
               count(*) FILTER (is_drifted) AS drifted_windows, count(*) FILTER (retrain) AS trigger_count,
               min(period) FILTER (retrain) AS first_trigger, max(period) FILTER (retrain) AS last_trigger
        FROM (SELECT {_UNNEST_THRESHOLDS}) LEFT JOIN ({_with_drift_counters(results_query)}) USING (monitor) GROUP BY monitor
    """


SETTINGS_SWEEP = (
    f"{_threshold_sweep_sql('day')} UNION ALL {_threshold_sweep_sql('week')}"
)

_ZONE_SCORES = _drift_scores_sql(
    f"SELECT zone_id AS subject, trip_count::DOUBLE AS x FROM ({TRAIN_ROWS})",
    f"""
    SELECT zone_id AS subject, {WEEK_START} AS period, trip_count::DOUBLE AS x
    FROM ({HISTORY}) WHERE pickup_hour >= TIMESTAMP '2025-07-01'
    """,
)
_ZONE_VERDICTS = f"SELECT *, subject AS monitor, drifted AS is_drifted FROM ({_ZONE_SCORES}) WHERE score IS NOT NULL"

ZONE_TRIGGERS = f"""
    SELECT subject AS zone_id, period AS week_start, size AS hours_used, score, drifted, drift_counter, retrain
    FROM ({_with_drift_counters(_ZONE_VERDICTS)})
"""

_FEATURE_SCORES = _drift_scores_sql(
    f"SELECT {_unpivot_sql(_MONITORED_FEATURES)} FROM ({TRAIN_ROWS})",
    f"SELECT {WEEK_START} AS period, {_unpivot_sql(_MONITORED_FEATURES)} FROM ({STREAMED_FEATURES})",
)

FEATURE_SCORES = f"""
    SELECT period AS week_start, subject AS feature, size AS current_rows, distance, score, drifted
    FROM ({_FEATURE_SCORES})
"""
