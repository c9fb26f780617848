"""DuckDB reference queries for naive Bayes jobs in ``training``, ``tuning`` and ``experiments``.

Multinomial naive Bayes has a closed-form solution, so even the tuned experiment can be
reproduced exactly. Holdouts 0 to 2 are the cross-validation folds, and holdout 3 is the test set.
"""

from foldwise.plans.common_sql import NUMERICS, RECORDS, auc, unpivot_inputs
from foldwise.plans.preparation_sql import SLOT_JOIN_CONDITION


def _log_ratio(numerator: str, denominator: str) -> str:
    return f"if({numerator} = 0, '-inf'::DOUBLE, ln(nullif({numerator}, 0) / ({denominator})))"


_CLASS_TOTAL = "sum(total + smoothing) OVER (PARTITION BY holdout, param_index, label)"

_MODELS = f"""{RECORDS},
held AS (SELECT *, if(split = 'test', 3, fold) AS holdout FROM usable),
fitting AS (
    SELECT * FROM (SELECT *, unnest([0, 1, 2, 3]) AS holdout FROM training) WHERE fold <> holdout
),
sums AS (
    SELECT holdout, column_name, category,
           coalesce(sum(x) FILTER (label = 0), 0) AS sum_0,
           coalesce(sum(x) FILTER (label = 1), 0) AS sum_1
    FROM {unpivot_inputs("fitting", "holdout, label")} GROUP BY ALL
),
slots AS (
    SELECT * FROM sums
    QUALIFY list_contains({NUMERICS}, column_name) OR row_number() OVER (
        PARTITION BY holdout, column_name ORDER BY sum_0 + sum_1, category DESC
    ) > 1
),
classes AS (
    SELECT holdout, count(record_id) AS n_fit, unnest([0, 1])::DOUBLE AS label,
           unnest([count(*) FILTER (fitting.label = 0), count(*) FILTER (fitting.label = 1)]) AS n
    FROM (SELECT unnest([0, 1, 2, 3]) AS holdout) LEFT JOIN fitting USING (holdout)
    GROUP BY holdout
),
priors AS (
    SELECT *, {_log_ratio("n + smoothing", "n_fit + 2 * smoothing")} AS log_prior
    FROM (SELECT *, unnest(range(7))::INT AS param_index,
                 unnest([0, 0.5, 1, 2, 5, 10, 20])::DOUBLE AS smoothing FROM classes)
),
weights AS (
    SELECT *, {_log_ratio("total + smoothing", _CLASS_TOTAL)} AS log_likelihood
    FROM (SELECT *, if(label = 1, sum_1, sum_0) AS total FROM priors JOIN slots USING (holdout))
),
held_inputs AS {unpivot_inputs("held", "record_id, holdout, label")},
unseen AS (
    SELECT record_id, holdout FROM held_inputs AS i
    ANTI JOIN sums AS l ON i.holdout = l.holdout AND {SLOT_JOIN_CONDITION}
),
scored AS (
    SELECT i.holdout, param_index, smoothing, n_fit, record_id, i.label,
           max(log_prior) FILTER (l.label = 0)
               + sum(x * log_likelihood ORDER BY i.column_name) FILTER (l.label = 0 AND x <> 0)
               AS raw_0,
           max(log_prior) FILTER (l.label = 1)
               + sum(x * log_likelihood ORDER BY i.column_name) FILTER (l.label = 1 AND x <> 0)
               AS raw_1
    FROM held_inputs AS i JOIN weights AS l ON i.holdout = l.holdout AND {SLOT_JOIN_CONDITION}
    WHERE record_id NOT IN (SELECT record_id FROM unseen)
    GROUP BY ALL
),
measured AS (
    SELECT holdout, param_index, smoothing, n_fit, coalesce(a.n_dropped, 0) AS n_dropped, auc,
           coalesce(n_positive + n_negative + a.n_dropped, 0) AS n_scored
    FROM priors
    LEFT JOIN {auc("scored", "holdout, param_index", "raw_1")} AS a USING (holdout, param_index)
    WHERE label = 1
),
winner AS (
    SELECT param_index, avg(auc) AS cv_auc FROM measured WHERE holdout < 3
    GROUP BY param_index HAVING count(auc) = 3
    ORDER BY sum(n_dropped) > 0, round(cv_auc, 12) DESC, param_index LIMIT 1
),
tested AS (SELECT * FROM measured JOIN winner USING (param_index) WHERE holdout = 3)"""

NAIVE_BAYES_FIT = f"""
WITH {_MODELS}
SELECT label, column_name, category, log_prior, log_likelihood
FROM weights WHERE holdout = 3 AND smoothing = 1 AND n > 0
"""

NAIVE_BAYES_RELOAD_SCORES = f"""
WITH {_MODELS}
SELECT record_id, label, raw_0, raw_1, (raw_1 > raw_0)::DOUBLE AS prediction
FROM scored WHERE holdout = 3 AND smoothing = 1
"""

CV_NAIVE_BAYES = f"""
WITH {_MODELS}
SELECT param_index, holdout AS fold, smoothing, n_fit, n_scored, n_dropped, auc
FROM measured WHERE holdout < 3
"""

EXPERIMENT_NAIVE_BAYES = f"""
WITH {_MODELS}
SELECT 'Naive Bayes' AS algorithm, if(count(*) = 1, 'FINISHED', 'FAILED') AS status,
       max(smoothing) AS smoothing, max(n_fit) AS n_train, max(n_scored) AS n_test,
       max(n_dropped) AS n_dropped, max(cv_auc) AS cv_auc, max(auc) AS auc
FROM tested
"""

EXPERIMENT_SECOND_NAMED = f"""
WITH run AS ({EXPERIMENT_NAIVE_BAYES})
SELECT 'default' AS experiment, status, '0.0.1' AS version, smoothing, auc,
       auc IS NOT NULL AS has_roc, status = 'FINISHED' AS model_loads
FROM run
UNION ALL
SELECT 'training_experiments', status, NULL, NULL, auc, false, status = 'FINISHED' FROM run
"""

EXPERIMENT_RESUME = f"""
WITH {_MODELS}
SELECT param_index, holdout AS fold, smoothing, auc, n_dropped, if(holdout < 2, 1, 2) AS attempt,
       param_index IN (SELECT param_index FROM winner) AS is_winner, 1::BIGINT AS n_runs
FROM measured WHERE holdout < 3
"""

EXPERIMENT_STRICT_FAILURE = f"""
WITH {_MODELS},
facts AS (
    SELECT unnest(['error', 'skip']) AS policy,
           (SELECT count(*) FROM records) - (SELECT count(*) FROM usable)
               + (SELECT count(DISTINCT record_id) FROM unseen WHERE holdout = 3) AS n_invalid,
           (SELECT count(DISTINCT label) = 2 FROM training) AS both_classes,
           EXISTS (SELECT 1 FROM sums WHERE holdout = 3
                   GROUP BY column_name HAVING count(category) = 1) AS constant_column
),
outcomes AS (
    SELECT *, both_classes AND (policy = 'skip' OR n_invalid = 0 AND NOT constant_column) AS ok
    FROM facts
)
SELECT policy, if(ok, 'FINISHED', 'FAILED') AS status, n_invalid, ok AS has_model,
       if(ok, (SELECT auc FROM measured WHERE holdout = 3 AND smoothing = 1), NULL) AS auc
FROM outcomes
"""
