"""DuckDB SQL for the shared query inputs, written for readability rather than performance."""

TRAILING_COLUMNS = (
    "lag_1h, lag_24h, lag_168h, rolling_mean_3h, rolling_mean_24h, rolling_mean_168h, "
    "rolling_std_24h, rolling_std_168h"
)
_MODEL_INPUTS = f"hour_of_day, day_of_week, month, is_weekend, is_rush_hour, {TRAILING_COLUMNS}, zone_hour_avg".split(
    ", "
)

WEEK_START = "date_trunc('week', pickup_hour)::TIMESTAMP"

CALENDAR_FEATURES = """
    hour(pickup_hour) AS hour_of_day, isodow(pickup_hour) - 1 AS day_of_week, month(pickup_hour) AS month,
    isodow(pickup_hour) >= 6 AS is_weekend, hour(pickup_hour) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour
"""


def _json_object(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END"


def _json_integer(field: str) -> str:
    is_integer = f"json_type(document, '{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(document ->> '{field}' AS BIGINT) END"


def _json_text(field: str, pattern: str) -> str:
    is_match = f"json_type(document, '{field}') = 'VARCHAR' AND regexp_full_match(document ->> '{field}', '{pattern}')"
    return f"CASE WHEN {is_match} THEN document ->> '{field}' END"


_WHOLE_HOUR_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):00:00"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
)

DECODED = f"""
    SELECT msg_offset, received_at, payload,
           CASE WHEN document IS NULL THEN 'bad_json' WHEN sent_zone IS NULL THEN 'bad_zone'
                WHEN sent_hour IS NULL THEN 'bad_time' WHEN sent_count IS NULL THEN 'bad_count'
                ELSE 'ok' END AS status,
           if(status = 'ok', sent_zone, NULL) AS zone_id,
           if(status = 'ok', sent_hour, NULL) AS pickup_hour,
           if(status = 'ok', sent_count, NULL) AS trip_count
    FROM (
        SELECT *, {_json_integer("zone_id")} AS sent_zone, {_json_integer("trip_count")} AS sent_count,
               TRY_CAST({_json_text("pickup_hour", _WHOLE_HOUR_PATTERN)} AS TIMESTAMP) AS sent_hour
        FROM (SELECT *, {_json_object("payload")} AS document FROM count_messages)
    )
"""

VALID_MESSAGES = (
    f"SELECT * EXCLUDE (payload, status) FROM ({DECODED}) WHERE status = 'ok'"
)

LATEST_MESSAGES = f"""
    SELECT * FROM ({VALID_MESSAGES}) QUALIFY row_number() OVER (PARTITION BY zone_id, pickup_hour ORDER BY msg_offset DESC) = 1
"""

MERGED = f"""
    SELECT zone_id, pickup_hour, coalesce(sent.trip_count, kept.trip_count) AS trip_count, msg_offset,
           CASE WHEN msg_offset IS NULL THEN 'kept' WHEN kept.trip_count IS NULL THEN 'inserted'
                WHEN sent.trip_count = kept.trip_count THEN 'confirmed' ELSE 'updated' END AS merge_action
    FROM zone_counts AS kept FULL JOIN ({LATEST_MESSAGES}) AS sent USING (zone_id, pickup_hour)
"""

STORED_COUNTS = "SELECT zone_id, pickup_hour, trip_count FROM zone_counts"
HISTORY = f"SELECT zone_id, pickup_hour, trip_count FROM ({MERGED})"

VALIDATED = f"""
    SELECT request_id, received_at,
           CASE WHEN document IS NULL THEN 'bad_json'
                WHEN NOT coalesce(asked_zone IN (SELECT zones.zone_id FROM zones), false) THEN 'bad_zone'
                WHEN asked_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
           asked_zone, asked_time
    FROM (
        SELECT *, TRY_CAST({_json_text("zone_id", "[0-9]+")} AS BIGINT) AS quoted_zone,
               coalesce({_json_integer("zone_id")}, quoted_zone) AS asked_zone,
               TRY_CAST(left({_json_text("pickup_hour", _TIMESTAMP_PATTERN)}, 19) AS TIMESTAMP) AS asked_time
        FROM (SELECT *, {_json_object("body")} AS document FROM forecast_requests)
    )
"""

ACCEPTED_REQUESTS = f"""
    SELECT request_id, received_at, asked_zone AS zone_id, asked_time AS pickup_time,
           date_trunc('hour', asked_time) AS pickup_hour
    FROM ({VALIDATED}) WHERE status = 'ok'
"""


def trailing_features_by_row_sql(demand_query: str) -> str:
    """Return SQL that adds lag and rolling features to each demand row, computed over its zone's preceding rows."""
    return f"""
        SELECT *, row_number() OVER in_time - 1 AS earlier_rows,
               lag(trip_count::DOUBLE, 1) OVER in_time AS lag_1h,
               lag(trip_count::DOUBLE, 24) OVER in_time AS lag_24h,
               lag(trip_count::DOUBLE, 168) OVER in_time AS lag_168h,
               avg(trip_count) OVER (in_time ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3h,
               avg(trip_count) OVER (in_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24h,
               avg(trip_count) OVER (in_time ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_mean_168h,
               stddev_samp(trip_count) OVER (in_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24h,
               stddev_samp(trip_count) OVER (in_time ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_std_168h
        FROM ({demand_query}) WINDOW in_time AS (PARTITION BY zone_id ORDER BY pickup_hour)
    """


def features_sql(demand_query: str) -> str:
    return f"""
        SELECT zone_id, pickup_hour, trip_count, {CALENDAR_FEATURES}, {TRAILING_COLUMNS}
        FROM ({trailing_features_by_row_sql(demand_query)}) WHERE earlier_rows >= 168
    """


def training_matrix_sql(demand_query: str, validation_start: str) -> str:
    return f"""
        SELECT pickup_hour, if(pickup_hour < TIMESTAMP '{validation_start}', 'train', 'validation') AS split,
               hour_of_day, day_of_week, month, is_weekend, is_rush_hour, {TRAILING_COLUMNS},
               avg(trip_count) FILTER (split = 'train') OVER (PARTITION BY zone_id, hour_of_day) AS zone_hour_avg,
               zone_id, trip_count
        FROM ({features_sql(demand_query)})
    """


MATRIX = training_matrix_sql(STORED_COUNTS, "2025-06-01")
TRAIN_ROWS = f"SELECT * FROM ({MATRIX}) WHERE split = 'train'"
VALIDATION_ROWS = f"SELECT * FROM ({MATRIX}) WHERE split = 'validation'"
STREAMED_FEATURES = f"SELECT * FROM ({features_sql(HISTORY)}) WHERE pickup_hour >= TIMESTAMP '2025-07-01'"

PROFILE = f"""
    SELECT zone_id, hour_of_day, count(*) AS train_rows, avg(trip_count) AS zone_hour_avg
    FROM ({TRAIN_ROWS}) GROUP BY ALL
"""

# Aggregates over an hour's 168 lookback rows. Expects ``hours_back`` and ``seen`` (the trip count, or 0 if missing).
TRAILING_AGGREGATES = """
    max(seen::DOUBLE) FILTER (hours_back = 1) AS lag_1h,
    max(seen::DOUBLE) FILTER (hours_back = 24) AS lag_24h,
    max(seen::DOUBLE) FILTER (hours_back = 168) AS lag_168h,
    avg(seen) FILTER (hours_back <= 3) AS rolling_mean_3h,
    avg(seen) FILTER (hours_back <= 24) AS rolling_mean_24h,
    avg(seen) AS rolling_mean_168h,
    stddev_samp(seen) FILTER (hours_back <= 24) AS rolling_std_24h,
    stddev_samp(seen) AS rolling_std_168h
"""


def explode_lookback_sql(source_query: str) -> str:
    """Return SQL that explodes each row into 168 lookback rows with ``hours_back`` and ``earlier_hour``."""
    return f"""
        SELECT *, pickup_hour - to_hours(hours_back) AS earlier_hour
        FROM (SELECT *, unnest(range(1, 169)) AS hours_back FROM ({source_query}))
    """


def trailing_features_by_time_sql(keys_query: str) -> str:
    """Return SQL that computes time-based lag and rolling features from the history for each distinct zone and hour."""
    return f"""
        SELECT asked.zone_id, asked.pickup_hour, count(trip_count) AS known_hours,
               {TRAILING_AGGREGATES.replace("seen", "coalesce(trip_count, 0)")}
        FROM ({explode_lookback_sql(f"SELECT DISTINCT zone_id, pickup_hour FROM ({keys_query})")}) AS asked
        LEFT JOIN ({HISTORY}) AS history ON history.zone_id = asked.zone_id AND history.pickup_hour = earlier_hour
        GROUP BY ALL
    """


def tree_leaves_sql(features_query: str) -> str:
    """Return SQL for each row's ``leaf`` value per tree; rows must have all model inputs and a ``model_version``."""
    input_exprs = ", ".join(
        f"coalesce({feature}::DOUBLE, 0)" for feature in _MODEL_INPUTS
    )
    return f"""
        WITH RECURSIVE cases AS MATERIALIZED (SELECT row_number() OVER () AS case_no, * FROM ({features_query})),
        vectors AS MATERIALIZED (SELECT case_no, [{input_exprs}] AS inputs FROM cases),
        tree_nodes AS MATERIALIZED (
            SELECT model_version, tree_no, node_no, list_position({_MODEL_INPUTS}, feature) AS input_no, threshold, leaf
            FROM (SELECT model_version, unnest(nodes, recursive := true) FROM served_models)
        ),
        walk AS (
            SELECT case_no, tree_nodes.* FROM cases JOIN tree_nodes USING (model_version) WHERE node_no = 0
            UNION ALL
            SELECT case_no, tree_nodes.*
            FROM (
                SELECT case_no, model_version, tree_no, 2 * node_no + if(inputs[input_no] < threshold, 1, 2) AS node_no
                FROM walk JOIN vectors USING (case_no) WHERE leaf IS NULL
            ) JOIN tree_nodes USING (model_version, tree_no, node_no)
        )
        SELECT cases.*, base_score, tree_no, leaf
        FROM cases JOIN served_models USING (model_version) JOIN walk USING (case_no) WHERE leaf IS NOT NULL
    """


def predictions_sql(features_query: str) -> str:
    return f"""
        SELECT * EXCLUDE (base_score, tree_no, leaf), max(base_score) + sum(leaf) AS prediction
        FROM ({tree_leaves_sql(features_query)}) GROUP BY ALL
    """


LATEST_VERSION = "(SELECT max(model_version) FROM served_models)"
UNNEST_VERSIONS = "unnest((SELECT list(model_version) FROM served_models))"


def live_version_sql(as_of: str) -> str:
    return f"(SELECT max(live.model_version) FROM served_models AS live WHERE live.registered_at <= {as_of})"


def error_metrics_sql(forecast_col: str) -> str:
    error = f"({forecast_col} - trip_count)"
    return f"""
        sqrt(avg({error} * {error})) AS rmse, avg(abs({error})) AS mae,
        avg(abs({error} / nullif(trip_count, 0))) AS mape
    """
