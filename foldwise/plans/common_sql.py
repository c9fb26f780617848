"""DuckDB SQL fragments shared by the reference queries of several jobs.

Column names and rules are deliberately duplicated rather than imported from the library, so
that a bug in the library shows up as a result mismatch.
"""

NUMERICS = [
    "age",
    "fnlwgt",
    "education_num",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
]
CATEGORICALS = ["workclass", "education", "relationship", "race", "sex"]


def render_each(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def entry_value(column: str, name: str) -> str:
    """Build SQL that looks up a run's tag, parameter or metric value by name."""
    return f"list_filter({column}, lambda e: e.name = '{name}')[1].val"


def unpivot_categories(table: str, keep: str) -> str:
    """Build SQL that unpivots categorical columns to ``(<keep>, column_name, category)`` rows."""
    template = f"SELECT {keep}, '{{0}}' AS column_name, {{0}} AS category FROM {table}"
    return f"({render_each(template, CATEGORICALS, ' UNION ALL ')})"


def unpivot_inputs(table: str, keep: str) -> str:
    """Build SQL that unpivots all feature columns to ``(<keep>, column_name, category, x)`` rows."""
    numeric_sql = render_each(
        f"SELECT {keep}, '{{0}}', NULL, {{0}} FROM {table}", NUMERICS, " UNION ALL "
    )
    return f"(SELECT *, 1::DOUBLE AS x FROM {unpivot_categories(table, keep)} UNION ALL {numeric_sql})"


def auc(table: str, group_by: str, score_col: str = "score") -> str:
    """Build SQL for per-group class counts and AUC, using the rank sum of the positives."""
    return f"""(
        SELECT {group_by},
               count(*) FILTER (ok AND label = 1) AS n_positive,
               count(*) FILTER (ok AND label = 0) AS n_negative,
               count(*) FILTER (NOT ok) AS n_dropped,
               (sum(mid_rank) FILTER (ok AND label = 1) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by}, ok ORDER BY {score_col})
                      + (count(*) OVER (PARTITION BY {group_by}, ok, {score_col}) - 1) / 2 AS mid_rank
            FROM (SELECT *, coalesce(label IN (0, 1) AND isfinite({score_col}), false) AS ok
                  FROM {table})
        )
        GROUP BY {group_by}
    )"""


def _key_hash(salt: str) -> str:
    return f"('0x' || md5('{salt}:100:' || record_id::VARCHAR)[:8])::BIGINT"


RECORDS = f"""
records AS (
    SELECT *, if({_key_hash("split")} % 10000 < 7000, 'train', 'test') AS split,
           ({_key_hash("fold")} % 3)::INT AS fold,
           CASE income WHEN '<=50K' THEN 0 WHEN '>50K' THEN 1 END::DOUBLE AS label
    FROM census_records
),
usable AS (
    SELECT * FROM records
    WHERE label IS NOT NULL AND {render_each("{0} IS NOT NULL", CATEGORICALS, " AND ")}
      AND {render_each("isfinite({0}) AND {0} >= 0", NUMERICS, " AND ")}
),
training AS (SELECT * FROM usable WHERE split = 'train')"""

FINISHED_RUNS = f"""
finished AS (
    SELECT *, if(isfinite({entry_value("metrics", "auc")}), {entry_value("metrics", "auc")}, NULL) AS auc
    FROM runs WHERE status = 'FINISHED'
)"""
