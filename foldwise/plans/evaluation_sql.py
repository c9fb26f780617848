"""DuckDB reference queries for the ``evaluation`` jobs that have exact results."""

from foldwise.plans.common_sql import FINISHED_RUNS, auc, unpivot_categories

_SCORES = """
scores AS (
    SELECT run_id, record_id, label, raw_prediction[2] AS score, probability[2] AS probability
    FROM predictions
),
valid AS (SELECT * FROM scores WHERE label IN (0, 1) AND isfinite(score))"""

_THRESHOLDS = f"""{_SCORES},
steps AS (
    SELECT run_id, score + 0.0 AS threshold,
           count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM valid GROUP BY ALL
),
points AS (
    SELECT run_id, threshold,
           (sum(p) OVER falling)::BIGINT AS tp, (sum(n) OVER falling)::BIGINT AS fp,
           (sum(p) OVER run)::BIGINT AS all_p, (sum(n) OVER run)::BIGINT AS all_n,
           row_number() OVER falling > 1 AND lead(p) OVER falling IS NOT DISTINCT FROM p
               AND lead(n) OVER falling IS NOT DISTINCT FROM n AS redundant
    FROM steps
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY threshold DESC)
    QUALIFY all_p > 0 AND all_n > 0
),
curves AS (
    SELECT run_id, tp, fp, threshold, fp / all_n AS fpr, tp / all_p AS tpr, redundant FROM points
    UNION ALL SELECT DISTINCT run_id, 0, 0, NULL, 0, 0, false FROM points
)"""

LABEL_SCORES = f"""
WITH {_SCORES}
SELECT run_id, record_id, label, score FROM scores WHERE isfinite(label) AND isfinite(score)
"""

AUC_BY_RUN = f"WITH {_SCORES} SELECT * FROM {auc('scores', 'run_id')}"

AUC_RAW_VS_PROBABILITY = f"""
WITH {_SCORES}
SELECT run_id, algorithm, r.n_positive + r.n_negative AS n_raw,
       p.n_positive + p.n_negative AS n_probability, r.auc AS auc_raw, p.auc AS auc_probability
FROM {auc("scores", "run_id")} AS r
JOIN {auc("scores", "run_id", "probability")} AS p USING (run_id)
LEFT JOIN runs USING (run_id)
"""

AUC_BY_CATEGORY = f"""
WITH {_SCORES},
described AS (SELECT * FROM valid JOIN census_records USING (record_id)),
cells AS {unpivot_categories("described", "run_id, label, score")}
SELECT * EXCLUDE (n_dropped) FROM {auc("cells", "run_id, column_name, category")}
"""

ROC_CURVE_STORE = (
    f"WITH {_THRESHOLDS} SELECT * EXCLUDE (redundant) FROM curves WHERE NOT redundant"
)

LEADER_ROC_CURVES = f"""
WITH {_THRESHOLDS}, {FINISHED_RUNS},
leaders AS (
    SELECT experiment, run_id FROM finished
    WHERE auc IS NOT NULL AND run_id IN (SELECT run_id FROM points)
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY auc DESC, run_id) = 1
)
SELECT experiment, tp, fp, run_id, threshold, fpr, tpr FROM leaders JOIN curves USING (run_id)
"""

BEST_THRESHOLD = f"""
WITH {_THRESHOLDS}
SELECT run_id, threshold, tp, fp, all_p - tp AS fn, all_n - fp AS tn FROM points
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY tp::HUGEINT * all_n - fp::HUGEINT * all_p DESC, threshold DESC
) = 1
"""

CHALLENGER_AUC = f"""
WITH once AS (SELECT DISTINCT run_id, record_id, label, probability[2] AS score FROM predictions),
incumbent AS (SELECT run_id FROM once GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1),
valid AS (SELECT * FROM once WHERE label IN (0, 1) AND isfinite(score)),
shared AS (
    SELECT c.run_id, i.run_id AS incumbent_id, label, c.score, i.score AS incumbent_score
    FROM valid AS c JOIN valid AS i USING (record_id, label)
    WHERE i.run_id = (SELECT run_id FROM incumbent) AND c.run_id <> i.run_id
)
SELECT run_id, incumbent_id, c.n_positive + c.n_negative AS n_shared, c.auc, i.auc AS incumbent_auc
FROM {auc("shared", "run_id, incumbent_id")} AS c
JOIN {auc("shared", "run_id", "incumbent_score")} AS i USING (run_id)
"""

AUC_VS_LOGGED = f"""
WITH {_SCORES}, {FINISHED_RUNS}
SELECT run_id, experiment, f.auc AS logged_auc, n_positive + n_negative AS n_valid,
       m.auc AS current_auc, round(f.auc - m.auc, 9) > 0.02 AS degraded
FROM finished AS f JOIN {auc("scores", "run_id")} AS m USING (run_id)
"""
