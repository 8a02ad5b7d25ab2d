"""DuckDB SQL for the queries on raw trips."""

from demandgrid.queries.inputs_sql import CALENDAR_FEATURES, WEEK_START

FILE_CONTENTS = r"""
    SELECT source_file, file_month, count(*) AS row_count, count(*) - count(pickup) AS null_pickups,
           min(pickup) AS first_pickup, max(pickup) AS last_pickup,
           count(*) FILTER (pickup < file_month) AS rows_before,
           count(*) FILTER (pickup >= file_month + INTERVAL 1 MONTH) AS rows_after
    FROM (
        SELECT source_file, tpep_pickup_datetime AS pickup,
               TRY_CAST(regexp_extract(source_file, '(\d{4}-\d\d)\.parquet$', 1) || '-01' AS DATE) AS file_month
        FROM trips
    ) GROUP BY ALL
"""

_NUMERIC_EXPRS = {
    "tpep_pickup_datetime": "epoch_us(tpep_pickup_datetime) / 1e6",
    "tpep_dropoff_datetime": "epoch_us(tpep_dropoff_datetime) / 1e6",
    **{
        name: name
        for name in (
            "pulocationid",
            "trip_distance",
            "passenger_count",
            "fare_amount",
            "total_amount",
        )
    },
}

TRIP_COLUMN_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, count(*) - count(x) AS missing_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_disc(x, 0.25) AS p25,
           quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT if(isfinite(({expr})::DOUBLE), ({expr})::DOUBLE, NULL) AS x FROM trips)
    """ for name, expr in _NUMERIC_EXPRS.items())

PICKUP_CALENDAR = f"""
    SELECT pickup_hour, trip_rows, {CALENDAR_FEATURES}, isodow(pickup_hour) AS iso_day_of_week,
           isodow(pickup_hour) >= 5 AS iso_is_weekend, year(pickup_hour) AS week_year,
           week(pickup_hour) AS week_number, {WEEK_START} AS week_start
    FROM (SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*) AS trip_rows FROM trips GROUP BY ALL)
    WHERE pickup_hour IS NOT NULL
"""

_TRIPS_WITH_OUTCOME = """
    SELECT *, CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
                   WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'bad_distance'
                   WHEN fare_amount IS NULL OR isnan(fare_amount) OR fare_amount <= 0 THEN 'bad_fare'
                   WHEN pulocationid IS NULL OR pulocationid NOT IN (SELECT zone_id FROM zones) THEN 'unknown_zone'
                   WHEN year(tpep_pickup_datetime) <> 2025 THEN 'wrong_year'
                   ELSE 'kept' END AS outcome
    FROM trips
"""

VALID_TRIPS = f"""
    SELECT tpep_pickup_datetime AS pickup_dt, tpep_dropoff_datetime AS dropoff_dt, pulocationid AS zone_id,
           trip_distance, passenger_count, fare_amount, total_amount
    FROM ({_TRIPS_WITH_OUTCOME}) WHERE outcome = 'kept'
"""

TRIP_OUTCOMES = f"""
    SELECT source_file, outcome, count(*) AS trip_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
    FROM ({_TRIPS_WITH_OUTCOME}) GROUP BY source_file, outcome
"""

_PICKUPS = f"""
    SELECT source_file, pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
    FROM ({_TRIPS_WITH_OUTCOME}) WHERE outcome = 'kept'
"""

COMBINED_HOURLY_COUNTS = f"""
    SELECT zone_id, pickup_hour, count(*) AS trip_count, count(DISTINCT source_file) AS file_count
    FROM ({_PICKUPS}) GROUP BY ALL
"""


def _demand_panel_sql(group_by_clause: str) -> str:
    return f"""
        WITH spans AS (
            SELECT min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour FROM ({_PICKUPS}) {group_by_clause}
        ),
        covered AS (SELECT DISTINCT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM spans)
        SELECT zone_id, pickup_hour, coalesce(trip_count, 0) AS trip_count
        FROM (SELECT zone_id, unnest((SELECT list(hour) FROM covered)) AS pickup_hour FROM zones)
        LEFT JOIN ({COMBINED_HOURLY_COUNTS}) USING (zone_id, pickup_hour)
    """


CONTINUOUS_PANEL = _demand_panel_sql("")

SPLIT_PANEL = f"""
    SELECT *, if(pickup_hour < TIMESTAMP '2025-07-01', 'train', 'stream') AS split
    FROM ({_demand_panel_sql("GROUP BY source_file")})
"""
