"""DuckDB SQL equivalents of the ``tracking`` plans."""

from string import ascii_lowercase, ascii_uppercase

from foldwise.plans.common_sql import FINISHED_RUNS, render_each, entry_value

EFFECTIVE_CALLS = """
decisive AS (
    SELECT * FROM tracking_calls
    WHERE kind IN ('start', 'end') OR kind IN ('tag', 'param', 'metric') AND name IS NOT NULL
    WINDOW same AS (PARTITION BY run_id, kind, if(kind IN ('start', 'end'), NULL, name))
    QUALIFY row_number() OVER (same ORDER BY called_at, call_id)
            = if(kind IN ('start', 'param'), 1, count(*) OVER same)
),
logged_runs AS (
    SELECT run_id,
           max(coalesce(text_value, 'default')) FILTER (kind = 'start') AS experiment,
           coalesce(max(coalesce(text_value, 'FINISHED')) FILTER (kind = 'end'), 'RUNNING')
               AS status,
           max(called_at) FILTER (kind = 'start') AS start_time,
           max(called_at) FILTER (kind = 'end') AS end_time,
           max(text_value) FILTER (kind = 'param' AND name = 'Algorithm') AS algorithm,
           max(text_value) FILTER (kind = 'tag' AND name = 'version') AS version,
           max(number_value) FILTER (kind = 'metric' AND name = 'auc') AS auc,
           count(*) FILTER (kind = 'tag') AS n_tags,
           count(*) FILTER (kind = 'param') AS n_params,
           count(*) FILTER (kind = 'metric') AS n_metrics
    FROM decisive GROUP BY run_id HAVING start_time IS NOT NULL
)"""

RUNS_FROM_CALLS = f"WITH {EFFECTIVE_CALLS} SELECT * FROM logged_runs"

RUN_STORE_UPSERT = f"""
WITH {EFFECTIVE_CALLS},
claims(run_id, kind, name, text_value, number_value, strength) AS (
    SELECT run_id, kind, name, if(kind = 'metric', NULL, text_value),
           if(kind = 'metric', number_value, NULL), if(kind = 'param', 0, 2)
    FROM decisive WHERE kind IN ('tag', 'param', 'metric')
    UNION ALL SELECT run_id, 'status', 'status', coalesce(text_value, 'FINISHED'), NULL, 2
              FROM decisive WHERE kind = 'end'
    UNION ALL SELECT run_id, 'status', 'status', 'RUNNING', NULL, 0 FROM logged_runs
    UNION ALL SELECT run_id, 'status', 'status', status, NULL, 1 FROM runs
    UNION ALL SELECT run_id, 'tag', unnest(tags).name, unnest(tags).val, NULL, 1 FROM runs
    UNION ALL SELECT run_id, 'param', unnest(params).name, unnest(params).val, NULL, 1 FROM runs
    UNION ALL SELECT run_id, 'metric', unnest(metrics).name, NULL, unnest(metrics).val, 1 FROM runs
)
SELECT * EXCLUDE (strength) FROM claims
WHERE run_id IN (SELECT run_id FROM runs UNION SELECT run_id FROM logged_runs)
QUALIFY strength = max(strength) OVER (PARTITION BY run_id, kind, name)
"""

RUN_SEARCH = f"""
WITH described AS (
    SELECT *, {entry_value("metrics", "auc")} AS auc,
           if(len(list_filter(params, lambda e: e.name = 'maxDepth')) > 0,
              {entry_value("params", "maxDepth")}, {entry_value("params", "Max Depth")}) AS depth
    FROM runs WHERE experiment = 'default' AND {entry_value("tags", "version")} = '0.0.1'
)
SELECT run_id, algorithm, status, start_time, try_cast(depth AS INT) AS max_depth, auc
FROM described
WHERE regexp_full_match(depth, '[0-9]{{1,9}}') AND max_depth >= 4 AND isfinite(auc) AND auc > 0.7
"""

RUN_LEADERBOARD = f"""
WITH {FINISHED_RUNS}
SELECT run_id, experiment,
       row_number() OVER (
           PARTITION BY experiment ORDER BY auc DESC NULLS LAST, algorithm NULLS FIRST, run_id
       ) AS place,
       algorithm, auc, model_path
FROM finished
"""

_HYPERPARAMETERS = (
    "reg_param elastic_net_param max_iter max_depth max_bins smoothing num_trees"
)
_NORMALIZED_NAME = f"translate(e.name, '{ascii_uppercase} _', '{ascii_lowercase}')"
_TYPED_PARAM = rf"""try_cast(regexp_extract(
    list_filter(params, lambda e: {_NORMALIZED_NAME} = replace('{{0}}', '_', ''))[1].val,
    '^[0-9]+(\.[0-9]+)?$'
) AS DOUBLE) AS {{0}}"""

RUN_PARAMS_TABLE = f"""
SELECT run_id, experiment, algorithm, {entry_value("tags", "version")} AS version,
       {entry_value("metrics", "auc")} AS auc, {render_each(_TYPED_PARAM, _HYPERPARAMETERS.split())}
FROM runs
"""

ALGORITHM_COMPARISON = f"""
WITH {FINISHED_RUNS}
SELECT experiment, {entry_value("tags", "version")} AS version, algorithm, count(*) AS n_runs,
       count(*) FILTER (status = 'FAILED') AS n_failed, count(auc) AS n_scored,
       avg(auc) AS mean_auc, max(auc) AS best_auc,
       first(run_id ORDER BY auc DESC, run_id) FILTER (auc IS NOT NULL) AS best_run_id
FROM runs LEFT JOIN (SELECT run_id, auc FROM finished) USING (run_id)
GROUP BY 1, 2, 3
"""

BEST_AUC_HISTORY = f"""
WITH {FINISHED_RUNS}
SELECT run_id, experiment, start_time, row_number() OVER history AS attempt, auc,
       max(auc) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
FROM finished WHERE auc IS NOT NULL
WINDOW history AS (PARTITION BY experiment ORDER BY start_time, run_id)
QUALIFY previous_best IS NULL OR auc > previous_best
"""

ARTIFACT_FOLDER_SIZES = """
WITH named AS (SELECT *, string_split(file_path, '/') AS names FROM artifact_files),
placed AS (
    SELECT *, unnest(list_distinct(list_transform(
        range(len(names)), lambda depth: coalesce(array_to_string(names[:depth], '/'), '')
    ))) AS folder
    FROM named WHERE len(list_filter(names, lambda name: name[1] IN ('_', '.'))) = 0
)
SELECT run_id, folder, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(modified_at) AS last_modified
FROM placed GROUP BY ALL
"""

SAVED_MODEL_AUDIT = """
WITH models AS (
    SELECT run_id, count(*) AS n, bool_or(file_path = 'model/metadata/_SUCCESS') AS complete
    FROM artifact_files WHERE starts_with(file_path, 'model/') GROUP BY run_id
),
described AS (SELECT *, coalesce(n, 0) AS n_model_files FROM runs LEFT JOIN models USING (run_id))
SELECT run_id, 'no_model' AS problem, n_model_files FROM described
WHERE status = 'FINISHED' AND n IS NULL
UNION ALL SELECT run_id, 'incomplete', n FROM described WHERE status = 'FINISHED' AND NOT complete
UNION ALL SELECT run_id, 'leftover', n FROM described WHERE status = 'FAILED' AND n > 0
UNION ALL (SELECT run_id, 'shared_path', n_model_files FROM described
           QUALIFY count(model_path) OVER (PARTITION BY model_path) > 1)
"""
