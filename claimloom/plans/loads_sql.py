"""DuckDB reference query for the column profiling job."""

from claimloom.plans.loads import RAW_EXTRACTS
from claimloom.sources.schemas import TABLE_SCHEMAS


def _column_profile_sql(table: str, column: str) -> str:
    return f"""(
WITH cells AS (SELECT {column}::VARCHAR AS cell FROM {table}),
     top AS (SELECT cell, count(*) AS n FROM cells WHERE trim(cell, ' ') <> '' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       100 * null_rows / nullif(total_rows, 0) AS null_percent, count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
       count(DISTINCT cell) AS distinct_values, (SELECT cell FROM top) AS top_value,
       coalesce((SELECT n FROM top), 0) AS top_rows
FROM cells)"""


EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table in RAW_EXTRACTS
    for column in TABLE_SCHEMAS[table].names
    if column != "loaded_at"
)
