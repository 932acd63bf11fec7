"""DuckDB reference SQL for the queries in ``tables``."""

from loadbay.schemas import CONTACT_FIELDS, EMPLOYEE_COLUMNS

_DATA_COLUMNS = {
    "emp_records": tuple(EMPLOYEE_COLUMNS),
    "contact_records": CONTACT_FIELDS,
}

CONFORMED_LINE_ITEMS = """
SELECT * REPLACE (
    l_orderkey::VARCHAR AS l_orderkey, l_partkey::VARCHAR AS l_partkey,
    l_suppkey::VARCHAR AS l_suppkey, l_shipdate AT TIME ZONE 'UTC' AS l_shipdate)
FROM lineitem
"""

COLUMN_LISTING = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
       count(*) AS row_count, count(*) - count({column}) AS null_count
FROM {table}
"""
    for table, columns in _DATA_COLUMNS.items()
    for position, column in enumerate(("id", "date_created", *columns), start=1)
)

LOAD_AUDIT = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, date_created, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (first_loaded < date_created) AS repeated_rows,
       coalesce(min(id) < max(max(id)) OVER (
           ORDER BY date_created ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
           AS overlaps_earlier
FROM (SELECT *, min(date_created) OVER (PARTITION BY {", ".join(columns)}) AS first_loaded
      FROM {table})
GROUP BY date_created
""" for table, columns in _DATA_COLUMNS.items())

EXPORTED_EMPLOYEES = """
SELECT id, date_created, first_name, last_name, hire_date, job_id FROM emp_records
"""
