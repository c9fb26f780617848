"""DuckDB SQL equivalents of the stored trial analyses in ``tuning``."""

from foldwise.plans.common_sql import FINISHED_RUNS

GRID_POINTS = """
counted AS (SELECT DISTINCT * FROM trials WHERE fold IN (0, 1, 2)),
eligible AS (
    SELECT run_id, param_index, sum(auc ORDER BY fold) / 3 AS cv_auc,
           sum(n_dropped)::BIGINT AS n_dropped, bool_or(n_dropped <> 0) AS dropped_rows,
           any_value(params) FILTER (fold = 0) AS params
    FROM counted WHERE isfinite(auc) GROUP BY ALL HAVING count(*) = 3
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS n_eligible FROM eligible
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY dropped_rows, round(cv_auc, 12) DESC, param_index
    ) = 1
)"""

TRIAL_SUMMARY = """
SELECT run_id, param_index, count(*) AS n_folds, count(valid) AS n_valid, avg(valid) AS mean_auc,
       stddev_pop(valid) AS std_auc, min(valid) AS min_auc, max(valid) AS max_auc,
       sum(n_dropped)::BIGINT AS n_dropped
FROM (SELECT DISTINCT *, if(isfinite(auc), auc, NULL) AS valid FROM trials)
GROUP BY ALL
"""

BEST_GRID_POINT = f"""
WITH {GRID_POINTS} SELECT run_id, param_index, cv_auc, n_dropped, n_eligible FROM winners
"""

BEST_PARAMS = f"""
WITH {GRID_POINTS}
SELECT run_id, item.name AS param_name, item.val AS param_value
FROM (SELECT run_id, unnest(params) AS item FROM winners)
"""

HYPERPARAMETER_EFFECTS = f"""
WITH {GRID_POINTS},
gaps AS (SELECT *, round(max(cv_auc) OVER (PARTITION BY run_id) - cv_auc, 12) AS gap FROM eligible)
SELECT algorithm, item.name AS param_name, item.val AS param_value, count(*) AS n_points,
       count(DISTINCT run_id) AS n_runs, avg(cv_auc) AS mean_cv_auc, avg(gap) AS mean_gap
FROM (SELECT run_id, cv_auc, gap, unnest(params) AS item FROM gaps) LEFT JOIN runs USING (run_id)
GROUP BY ALL
"""

MISSING_TRIALS = """
WITH points AS (
    SELECT run_id, algorithm,
           unnest(range(CASE algorithm WHEN 'Logistic Regression' THEN 27
                                       WHEN 'Decision Tree' THEN 12
                                       WHEN 'Naive Bayes' THEN 7
                                       WHEN 'Random Forest' THEN 12 END))::INT AS param_index
    FROM runs WHERE status IN ('FAILED', 'RUNNING') AND run_id IN (SELECT run_id FROM trials)
)
SELECT run_id, param_index, fold, algorithm
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM points)
ANTI JOIN trials USING (run_id, param_index, fold)
"""

CV_HOLDOUT_RANKS = f"""
WITH {GRID_POINTS}, {FINISHED_RUNS}
SELECT run_id, experiment, cv_auc, auc,
       row_number() OVER (PARTITION BY experiment ORDER BY round(cv_auc, 12) DESC, run_id)
           AS cv_place,
       row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, run_id) AS holdout_place
FROM finished JOIN winners USING (run_id) WHERE auc IS NOT NULL
"""
