"""DuckDB reference queries for the ``preparation`` jobs."""

from foldwise.plans.common_sql import (
    CATEGORICALS,
    NUMERICS,
    RECORDS,
    unpivot_categories,
    render_each,
    unpivot_inputs,
)

VOCABULARY = f"""{RECORDS},
vocabulary AS (
    SELECT column_name, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index,
           (count(*) OVER (PARTITION BY column_name) - 1)::INT AS last_index
    FROM {unpivot_categories("training", "record_id")}
    GROUP BY column_name, category
)"""


def layout_ctes(has_slot: str = "category_index < last_index") -> str:
    """Build the CTEs up to and including ``layout``, which has one row per feature vector slot."""
    return f"""{VOCABULARY},
    layout AS (
        SELECT column_name, category,
               (row_number() OVER (
                   ORDER BY list_position({CATEGORICALS + NUMERICS}, column_name), category_index
               ) - 1)::INT AS slot
        FROM (SELECT column_name, category, category_index FROM vocabulary WHERE {has_slot}
              UNION ALL SELECT unnest({NUMERICS}), NULL, 0)
    )"""


SLOT_JOIN_CONDITION = (
    "i.column_name = l.column_name AND i.category IS NOT DISTINCT FROM l.category"
)

KEYED_SPLIT = f"""
WITH {RECORDS}
SELECT record_id, split, income, {render_each("{0}", NUMERICS + CATEGORICALS)} FROM records
"""

SPLIT_CLASS_COUNTS = f"""
WITH {RECORDS}
SELECT split, income, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY split))::BIGINT AS split_rows,
       n_rows / split_rows AS share
FROM records GROUP BY split, income
"""

FOLD_ASSIGNMENT = (
    f"WITH {RECORDS} SELECT record_id, fold FROM records WHERE split = 'train'"
)

_VALIDATION_TEMPLATE = "SELECT record_id, '{0}', CASE WHEN {0} IS NULL THEN 'missing' %s END FROM census_records"
_NUMERIC_VALIDATION = (
    _VALIDATION_TEMPLATE
    % "WHEN NOT isfinite({0}) THEN 'not_finite' WHEN {0} < 0 THEN 'negative'"
)
_LABEL_VALIDATION = (
    _VALIDATION_TEMPLATE % "WHEN {0} NOT IN ('<=50K', '>50K') THEN 'unknown_label'"
)

TRAINING_ROW_VALIDATION = f"""
SELECT * FROM (
    {_LABEL_VALIDATION.format("income")}
    UNION ALL {render_each(_NUMERIC_VALIDATION, NUMERICS, " UNION ALL ")}
    UNION ALL {render_each(_VALIDATION_TEMPLATE % "", CATEGORICALS, " UNION ALL ")}
) AS faults(record_id, column_name, reason)
WHERE reason IS NOT NULL
"""

FOLD_UNSEEN_CATEGORIES = f"""
WITH {RECORDS},
cells AS (
    SELECT if(split = 'test', 'test', 'fold_' || fold) AS holdout, column_name, category,
           count(*) AS n_rows, min(record_id) AS first_record_id
    FROM {unpivot_categories("usable", "record_id, split, fold")} GROUP BY ALL
)
SELECT * FROM cells AS h
WHERE NOT EXISTS (
    SELECT 1 FROM cells AS f
    WHERE f.column_name = h.column_name AND f.category = h.category
      AND f.holdout NOT IN ('test', h.holdout)
)
"""

ARRIVAL_UNSEEN_CATEGORIES = f"""
WITH cells AS (
    SELECT *, unnest((SELECT list(DISTINCT run_id) FROM model_weights)) AS run_id
    FROM {unpivot_categories("census_arrivals", "arrival_id, person_id, sent_at")}
)
SELECT run_id, column_name, category, count(DISTINCT arrival_id) AS n_arrivals,
       count(DISTINCT person_id) AS n_persons, min(sent_at) AS first_sent_at
FROM cells AS c
WHERE NOT EXISTS (
    SELECT 1 FROM model_weights AS w
    WHERE w.run_id = c.run_id AND w.input_column = c.column_name AND w.category = c.category
)
GROUP BY ALL
"""

CATEGORY_INDEX = f"WITH {VOCABULARY} SELECT * EXCLUDE (last_index) FROM vocabulary"

LABEL_INDEX = f"""
WITH {RECORDS},
classes AS (
    SELECT income, (row_number() OVER (ORDER BY count(*) DESC, income) - 1)::DOUBLE AS number
    FROM records WHERE split = 'train' AND income IS NOT NULL GROUP BY income
)
SELECT record_id, number AS label, records.label AS pinned_label
FROM records LEFT JOIN classes USING (income)
"""

ONE_HOT_ENCODE = f"""
WITH {VOCABULARY}
SELECT record_id, column_name, category_index, coalesce(size, 0) AS vector_size,
       nullif(category_index, last_index) AS hot_slot
FROM {unpivot_categories("usable", "record_id")}
LEFT JOIN vocabulary USING (column_name, category)
LEFT JOIN (SELECT DISTINCT column_name, last_index AS size FROM vocabulary) USING (column_name)
"""

FEATURE_VECTORS = f"""
WITH {layout_ctes()},
unseen AS (
    SELECT record_id FROM {unpivot_categories("usable", "record_id")}
    ANTI JOIN vocabulary USING (column_name, category)
)
SELECT record_id, slot, split, label, x AS slot_value
FROM {unpivot_inputs("usable", "record_id, split, label")} AS i JOIN layout AS l ON {SLOT_JOIN_CONDITION}
WHERE x <> 0 AND record_id NOT IN (SELECT record_id FROM unseen)
"""

FEATURE_LAYOUT = f"""
WITH {layout_ctes()},
dense AS (
    SELECT l.*, if(i.category <> l.category, 0, x) AS x
    FROM layout AS l LEFT JOIN {unpivot_inputs("training", "record_id")} AS i USING (column_name)
)
SELECT slot, column_name, category, count(*) FILTER (x <> 0) AS n_nonzero,
       avg(x) AS mean_value, stddev_samp(x) AS std_value
FROM dense GROUP BY ALL
"""

SCORABLE_FORMS = f"""
forms AS (
    SELECT DISTINCT * FROM census_arrivals WHERE {render_each("isfinite({0})", NUMERICS, " AND ")}
)"""

ARRIVAL_FEATURE_VECTORS = f"""
WITH {layout_ctes(has_slot="true")}, {SCORABLE_FORMS}
SELECT arrival_id, slot, x AS slot_value
FROM {unpivot_inputs("forms", "arrival_id")} AS i JOIN layout AS l ON {SLOT_JOIN_CONDITION}
WHERE x <> 0
"""
