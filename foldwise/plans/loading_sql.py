"""DuckDB reference queries for the ``loading`` jobs."""

from foldwise.plans.common_sql import NUMERICS

_COLUMNS = """age workclass fnlwgt education education_num marital_status occupation relationship
    race sex capital_gain capital_loss hours_per_week native_country income""".split()

_FIELDS = r"""list_transform(
    regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
    lambda field: regexp_replace(field, '^"(.*)"$', '\1')
)"""


def _parse_number(position: int) -> str:
    number_regex = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match(f[{position}], '{number_regex}'), trim(f[{position}])::DOUBLE, NULL)"


_TYPED_COLUMNS = ", ".join(
    f"{_parse_number(i) if name in NUMERICS else f'f[{i}]'} AS {name}"
    for i, name in enumerate(_COLUMNS, start=1)
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"(f[{i}] IS NOT NULL AND {_parse_number(i)} IS NULL)"
    for i, name in enumerate(_COLUMNS, start=1)
    if name in NUMERICS
)

LOADED_ROWS = f"""
data_lines AS (
    SELECT file_id, list_transform({_FIELDS}, lambda field: nullif(field, '')) AS f
    FROM census_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
),
loaded AS (SELECT file_id, {_TYPED_COLUMNS} FROM data_lines)"""

CENSUS_TABLE_LOAD = f"WITH {LOADED_ROWS} SELECT * EXCLUDE (file_id) FROM loaded"

CENSUS_CLEAN_LOAD = f"""
WITH cleaned AS (
    SELECT file_id, line_no,
           list_transform({_FIELDS}, lambda field: nullif(nullif(trim(field, ' '), ''), '?')) AS f
    FROM census_lines WHERE trim(line_text, ' ') <> ''
),
judged AS (
    SELECT *, CASE WHEN len(f) <> 15 THEN 'field_count'
                   WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS reason
    FROM cleaned WHERE f[1] IS DISTINCT FROM 'age'
)
SELECT file_id, line_no, reason, {_TYPED_COLUMNS}
FROM (SELECT * REPLACE (if(reason IS NULL, f, NULL) AS f) FROM judged)
"""
