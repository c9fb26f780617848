"""DuckDB SQL equivalents of the ``scoring`` plans."""

from foldwise.plans.common_sql import CATEGORICALS, FINISHED_RUNS, NUMERICS, render_each
from foldwise.plans.preparation_sql import SCORABLE_FORMS

_COLUMN_CASE_TEMPLATE = "WHEN '{0}' THEN {0}"
_NUMERIC_VALUE = (
    f"CASE input_column {render_each(_COLUMN_CASE_TEMPLATE, NUMERICS, ' ')} END"
)
_CATEGORY_VALUE = (
    f"CASE input_column {render_each(_COLUMN_CASE_TEMPLATE, CATEGORICALS, ' ')} END"
)

LINEAR_SCORES = f"""
terms AS (
    SELECT *, if(input_column IS NULL OR {_CATEGORY_VALUE} = category, 1, coalesce({_NUMERIC_VALUE}, 0)) AS x
    FROM (SELECT *, unnest((SELECT list(term_id) FROM model_weights)) AS term_id FROM forms)
    JOIN model_weights USING (term_id)
),
linear_scores AS (
    SELECT run_id, arrival_id, coalesce(sum(x * weight_0) FILTER (x <> 0), 0) AS raw_0,
           coalesce(sum(x * weight_1) FILTER (x <> 0), 0) AS raw_1,
           (raw_1 > raw_0 AND NOT isnan(raw_1) AND NOT isnan(raw_0))::DOUBLE AS prediction
    FROM terms GROUP BY run_id, arrival_id
)"""

_TREE_SCORES = f"""
walk AS (
    SELECT arrival_id, root.run_id, root.tree_no, root.node_no
    FROM (SELECT *, unnest((SELECT list(n) FROM model_nodes AS n WHERE node_no = 1)) AS root
          FROM forms)
    UNION ALL
    SELECT arrival_id, run_id, tree_no,
           2 * node_no + if({_NUMERIC_VALUE} > threshold OR {_CATEGORY_VALUE} = category, 1, 0)
    FROM walk JOIN model_nodes USING (run_id, tree_no, node_no) JOIN forms USING (arrival_id)
    WHERE input_column IS NOT NULL
),
stops AS (
    SELECT run_id, arrival_id, tree_no,
           arg_max(coalesce(count_1 / nullif(count_0 + count_1, 0), 0), node_no) AS share
    FROM walk JOIN model_nodes USING (run_id, tree_no, node_no) GROUP BY ALL
),
tree_scores AS (
    SELECT run_id, arrival_id, avg(share) AS probability,
           (round(probability, 12) > 0.5)::DOUBLE AS prediction
    FROM stops GROUP BY run_id, arrival_id
)"""

LATEST_FORMS = """
latest AS (
    SELECT person_id, first(arrival_id ORDER BY sent_at DESC NULLS LAST, arrival_id DESC)
               AS arrival_id
    FROM forms GROUP BY person_id
)"""

SCORE_SAVED_LINEAR = (
    f"WITH {SCORABLE_FORMS}, {LINEAR_SCORES} SELECT * FROM linear_scores"
)

SCORE_SAVED_TREES = (
    f"WITH RECURSIVE {SCORABLE_FORMS}, {_TREE_SCORES} SELECT * FROM tree_scores"
)

SCORE_WITH_CHAMPION = f"""
WITH RECURSIVE {SCORABLE_FORMS}, {LINEAR_SCORES}, {_TREE_SCORES}, {LATEST_FORMS}, {FINISHED_RUNS},
champion AS (
    SELECT run_id FROM finished
    WHERE auc IS NOT NULL
      AND run_id IN (SELECT run_id FROM model_weights UNION SELECT run_id FROM model_nodes)
    ORDER BY auc DESC, run_id LIMIT 1
),
classes AS (
    SELECT run_id, arrival_id, prediction FROM linear_scores
    UNION ALL
    SELECT run_id, arrival_id, prediction FROM tree_scores ANTI JOIN model_weights USING (run_id)
)
SELECT person_id, arrival_id, run_id, prediction
FROM latest JOIN classes USING (arrival_id) JOIN champion USING (run_id)
"""
