"""DuckDB SQL for the training run and model registry queries."""

from demandgrid.queries.evaluation_sql import NAIVE_ERRORS
from demandgrid.queries.inputs_sql import MATRIX

_INFINITY = "'infinity'::DOUBLE"

_RUNS = """
    SELECT *, metrics['val_rmse'] AS val_rmse, metrics['promoted'] = 1 AS logged_promoted,
           coalesce(list_contains(map_keys(tags), 'trigger'), false) AS is_retrain
    FROM training_runs
"""
_FINISHED_RUNS = f"SELECT * FROM ({_RUNS}) WHERE isfinite(val_rmse)"
_VERSIONS = f"FROM model_versions LEFT JOIN (SELECT run_id, val_rmse, metrics FROM ({_RUNS})) USING (run_id)"

LOGGED_VALUES = f"""
    WITH kept AS (FROM training_runs WHERE run_id <> 'naive_baselines'),
    sizes AS (
        SELECT ['dataset_rows', 'train_rows', 'validation_rows', 'feature_count'] AS names,
               [count(*), count(*) FILTER (split = 'train'), count(*) FILTER (split = 'validation'), 15] AS numbers
        FROM ({MATRIX})
    )
    SELECT run_id, 'tag' AS kind, unnest(map_keys(tags)) AS entry_name, unnest(map_values(tags)) AS text_value,
           NULL::DOUBLE AS number_value
    FROM kept
    UNION ALL SELECT run_id, 'param', unnest(map_keys(params)), unnest(map_values(params)), NULL FROM kept
    UNION ALL SELECT run_id, 'metric', unnest(map_keys(metrics)), NULL, unnest(map_values(metrics)) FROM kept
    UNION ALL SELECT 'naive_baselines', 'tag', 'model', 'naive', NULL
    UNION ALL SELECT 'naive_baselines', 'param', unnest(names), unnest(numbers)::VARCHAR, NULL FROM sizes
    UNION ALL SELECT 'naive_baselines', 'metric', 'baseline_lag' || forecast[5:-2] || '_rmse', NULL, rmse
    FROM ({NAIVE_ERRORS})
"""

RUN_HISTORY = f"""
    SELECT run_id, model_name, row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id) AS run_no,
           coalesce(nullif(run_name, ''), 'unnamed') AS run_name, start_time, val_rmse,
           CASE WHEN logged_promoted IS NULL THEN 'base' WHEN logged_promoted THEN 'promoted'
                ELSE 'rejected' END AS status
    FROM ({_RUNS})
"""

CHAMPIONS = f"""
    SELECT model_name, model_version, run_id, coalesce(val_rmse, {_INFINITY}) AS champion_rmse,
           champion_rmse * 0.95::DOUBLE AS promotion_bar
    FROM (SELECT model_name FROM training_runs UNION SELECT model_name FROM model_versions)
    LEFT JOIN ({_VERSIONS}) USING (model_name)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC) = 1
"""

PROMOTION_AUDIT = f"""
    SELECT run.run_id, run.model_name, run.val_rmse, champion.model_version AS champion_version,
           coalesce(champion.val_rmse, {_INFINITY}) AS champion_rmse,
           NOT isnan(champion_rmse) AND run.val_rmse < champion_rmse * 0.95::DOUBLE AS should_promote,
           logged_promoted, should_promote = logged_promoted AS agrees
    FROM ({_RUNS}) AS run
    LEFT JOIN ({_VERSIONS}) AS champion ON champion.model_name = run.model_name AND registered_at <= start_time
    WHERE is_retrain AND run.val_rmse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run.run_id ORDER BY champion.model_version DESC) = 1
"""

CHAMPION_CHAINS = f"""
    WITH RECURSIVE runs AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id) AS turn FROM ({_FINISHED_RUNS})
    ),
    chain(model_name, turn, champion_rmse, promoted, reigning_rmse, versions) AS (
        SELECT DISTINCT model_name, 0::BIGINT, {_INFINITY}, false, {_INFINITY}, 0::BIGINT FROM runs
        UNION ALL
        SELECT runs.model_name, runs.turn, reigning_rmse,
               NOT is_retrain OR val_rmse < reigning_rmse * 0.95::DOUBLE AS wins,
               if(wins, val_rmse, reigning_rmse), versions + wins::BIGINT
        FROM chain JOIN runs ON runs.model_name = chain.model_name AND runs.turn = chain.turn + 1
    )
    SELECT run_id, model_name, val_rmse, champion_rmse, promoted, if(promoted, versions, NULL) AS model_version
    FROM runs JOIN chain USING (model_name, turn)
"""

COMPLETED_REGISTRY = f"""
    SELECT model_name, model_version, run_id, false AS is_new FROM model_versions
    UNION ALL
    SELECT model_name, coalesce(highest, 0) + row_number() OVER (PARTITION BY model_name ORDER BY start_time, run_id),
           run_id, true
    FROM ({_FINISHED_RUNS}) ANTI JOIN model_versions USING (run_id)
    LEFT JOIN (SELECT model_name, max(model_version) AS highest FROM model_versions GROUP BY ALL) USING (model_name)
    WHERE NOT is_retrain OR logged_promoted
"""

MODEL_GAINS = f"""
    SELECT model_name, count(*) AS version_count, min(model_version) AS first_version,
           first(val_rmse ORDER BY model_version) AS first_rmse,
           first(model_version ORDER BY val_rmse, model_version) AS best_version, min(val_rmse) AS best_rmse,
           (first_rmse - best_rmse) / nullif(first_rmse, 0) AS gain,
           first(list_min([error FOR error IN naive IF isfinite(error)]) ORDER BY model_version) AS naive_rmse
    FROM (
        SELECT *, [metrics['baseline_lag' || lag || '_rmse'] FOR lag IN [1, 24, 168]] AS naive
        FROM ({_VERSIONS}) WHERE isfinite(val_rmse)
    ) GROUP BY model_name
"""
