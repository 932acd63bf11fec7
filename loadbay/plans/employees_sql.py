"""DuckDB reference SQL for the queries in ``employees``."""

from loadbay.plans.common_sql import CURRENT_EMPLOYEES_CTE
from loadbay.schemas import EMPLOYEE_COLUMNS

_USABLE_SALARY = "CASE WHEN isfinite(salary) AND salary > 0 THEN salary END"
_HIRE_DATE_FORMAT_CHECK = (
    "regexp_full_match(hire_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')"
)

EMPLOYEE_PREVIEW = """
SELECT first_name, last_name, hire_date, job_id FROM emp_records ORDER BY id LIMIT 5
"""

CURRENT_EMPLOYEES = f"""
WITH {CURRENT_EMPLOYEES_CTE},
loads AS (
    SELECT employee_id, count(*) AS row_count, min(date_created) AS first_loaded_at
    FROM emp_records GROUP BY ALL
)
SELECT id, {", ".join(EMPLOYEE_COLUMNS)}, row_count, first_loaded_at
FROM staff JOIN loads USING (employee_id)
"""

EMPLOYEE_VERSIONS = """
WITH edits AS (
    SELECT * FROM emp_records WHERE employee_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY employee_id, updated_at)
),
changes AS (
    SELECT * FROM edits
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_time = 1
         OR job_id IS DISTINCT FROM lag(job_id) OVER in_time
         OR salary IS DISTINCT FROM lag(salary) OVER in_time
         OR manager_id IS DISTINCT FROM lag(manager_id) OVER in_time
         OR is_active IS DISTINCT FROM lag(is_active) OVER in_time
)
SELECT employee_id, (row_number() OVER in_time)::INTEGER AS version_no,
       job_id, salary, manager_id, is_active,
       updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY employee_id ORDER BY updated_at)
"""


def _column_profile(name: str, type_name: str) -> str:
    string_metrics = (
        f"min(length({name}))::INTEGER AS min_length, max(length({name}))::INTEGER AS max_length, "
        f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded_count"
    )
    non_string_metrics = (
        "NULL::INTEGER AS min_length, NULL::INTEGER AS max_length, NULL AS padded_count"
    )
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
       count(DISTINCT {name}) AS distinct_count,
       (SELECT coalesce(max(copies), 0)
        FROM (SELECT count({name}) AS copies FROM emp_records GROUP BY {name})) AS top_count,
       {string_metrics if type_name == "string" else non_string_metrics}
FROM emp_records
"""


COLUMN_PROFILE = "UNION ALL".join(
    _column_profile(*column) for column in EMPLOYEE_COLUMNS.items()
)

QUALITY_VIOLATIONS = f"""
WITH {CURRENT_EMPLOYEES_CTE},
checked AS (
    SELECT employee_id,
           coalesce(trim(first_name, ' '), '') = '' OR coalesce(trim(last_name, ' '), '') = ''
               AS missing_name,
           NOT coalesce({_HIRE_DATE_FORMAT_CHECK}, false) OR try_strptime(hire_date, '%d-%b-%y') IS NULL
               AS bad_hire_date,
           {_USABLE_SALARY} IS NULL AS bad_salary,
           manager_id NOT IN (SELECT employee_id FROM staff) AS unknown_manager,
           manager_id = employee_id AS own_manager,
           trim(email, ' ') != '' AND count(*) OVER (PARTITION BY lower(trim(email, ' '))) > 1
               AS shared_email
    FROM staff
)
SELECT employee_id, rule_name
FROM checked UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE employee_id)))
WHERE is_broken
"""

HIRING_ROLLUP = f"""
WITH {CURRENT_EMPLOYEES_CTE},
centuries AS (
    SELECT *, year(date_created AT TIME ZONE 'UTC') AS load_year,
           CASE WHEN {_HIRE_DATE_FORMAT_CHECK} THEN hire_date[8:9]::INTEGER END AS short_year,
           (load_year - short_year) // 100 * 100 + short_year AS long_year
    FROM staff
),
hired AS (
    SELECT *, year(try_strptime(hire_date[1:7] || long_year, '%d-%b-%Y'))::INTEGER AS hire_year
    FROM centuries
)
SELECT ['job_year', 'job', NULL, 'all'][grouping(job_id, hire_year) + 1] AS grain,
       job_id, hire_year, count(*) AS headcount,
       count(*) FILTER (lower(is_active) = 'true') AS active_count,
       avg({_USABLE_SALARY}) AS avg_salary
FROM hired GROUP BY ROLLUP (job_id, hire_year)
"""

_HIERARCHY_CTES = f"""RECURSIVE {CURRENT_EMPLOYEES_CTE},
chains AS (
    SELECT employee_id, CASE WHEN manager_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS state,
           employee_id AS top_employee_id, 0 AS depth
    FROM staff WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM staff)
    UNION ALL
    SELECT staff.employee_id, state, top_employee_id, depth + 1
    FROM chains JOIN staff ON staff.manager_id = chains.employee_id
)"""

REPORTING_CHAINS = f"""
WITH {_HIERARCHY_CTES}
SELECT employee_id, coalesce(state, 'cyclic') AS chain_state, top_employee_id, depth
FROM staff LEFT JOIN chains USING (employee_id)
"""

TEAM_TOTALS = f"""
WITH {_HIERARCHY_CTES},
teams AS (
    SELECT employee_id AS head, employee_id AS member, 0 AS steps FROM chains
    UNION ALL
    SELECT head, employee_id, steps + 1 FROM teams JOIN staff ON manager_id = member
)
SELECT head AS employee_id, count(*) FILTER (steps = 1) AS direct_reports,
       count(*) - 1 AS total_reports, max(steps) AS levels_below,
       coalesce(sum({_USABLE_SALARY}), 0) AS team_salary
FROM teams JOIN staff ON staff.employee_id = member GROUP BY head
"""

KEYED_MESSAGES = r"""
SELECT (employee_id % 16 + 16) % 16 AS partition_id,
       row_number() OVER (
           PARTITION BY partition_id
           ORDER BY date_created >= TIMESTAMPTZ '2024-02-01 00:00:00+00', id) - 1 AS msg_offset,
       employee_id::VARCHAR AS key_text,
       concat(first_name, ';', last_name, ';', hire_date, ';', job_id) AS value_text
FROM emp_records
WHERE employee_id IS NOT NULL
  AND NOT regexp_matches(concat(first_name, last_name, hire_date, job_id), '[;\r\n]')
"""
