"""DuckDB reference SQL for the queries in ``csv_files``. Generated keys are omitted."""

from loadbay.plans.common_sql import (
    CSV_FILE_CTES,
    LOAD_TIME,
    CURRENT_EMPLOYEES_CTE,
    csv_fields,
    fit,
    inferred_type,
    typed_fields,
)
from loadbay.schemas import EMPLOYEE_COLUMNS

_COLUMN_NAMES = list(EMPLOYEE_COLUMNS)
_COLUMN_LIST_SQL = ", ".join(_COLUMN_NAMES)
_DECLARED_COLUMNS = EMPLOYEE_COLUMNS | {"badge_no": "bigint", "is_active": "boolean"}


def _as_stored(at: int) -> str:
    """Return SQL for the string value of ``fields[at]`` after a load with type inference."""
    expr = f"fields[{at}]"
    return f"""CASE WHEN types[{at}] IN ('int', 'bigint', 'decimal') THEN {expr}::HUGEINT::VARCHAR
                    WHEN types[{at}] = 'boolean' THEN lower({expr}) ELSE {expr} END"""


_COLUMN_POSITIONS = range(1, len(_COLUMN_NAMES) + 1)

LOADED_EMPLOYEES = f"""
WITH {CSV_FILE_CTES},
loaded AS (SELECT fields FROM data_lines JOIN latest USING (download_id) WHERE is_standard),
inferred AS (
    SELECT [{", ".join(inferred_type(f"fields[{pos}]") for pos in _COLUMN_POSITIONS)}] AS types FROM loaded
),
stored AS (
    SELECT [{", ".join(map(_as_stored, _COLUMN_POSITIONS))}] AS fields
    FROM (SELECT fields, (SELECT types FROM inferred) AS types FROM loaded)
)
SELECT {LOAD_TIME} AS date_created, {typed_fields(EMPLOYEE_COLUMNS)} FROM stored
"""

APPENDED_EMPLOYEES = f"""
WITH {CSV_FILE_CTES},
by_name AS (
    SELECT [fields[list_position(names, name)] FOR name IN {_COLUMN_NAMES}] AS fields
    FROM data_lines JOIN latest USING (download_id)
    WHERE list_unique(names) = len(names) AND list_has_all({_COLUMN_NAMES}, names)
)
SELECT date_created, {_COLUMN_LIST_SQL} FROM emp_records
UNION ALL
SELECT {LOAD_TIME}, {typed_fields(EMPLOYEE_COLUMNS)} FROM by_name
"""

DATABASE_EMPLOYEES = f"""
WITH {CSV_FILE_CTES}
SELECT * REPLACE (employee_id::VARCHAR AS employee_id)
FROM (SELECT {typed_fields(EMPLOYEE_COLUMNS | {"manager_id": "string"})}
      FROM data_lines JOIN fetched USING (download_id) WHERE is_standard)
"""

TYPED_LINES = f"""
WITH {CSV_FILE_CTES}
SELECT download_id, {typed_fields(_DECLARED_COLUMNS)} FROM data_lines WHERE is_standard
"""

_TYPE_MISMATCH_CASES = " ".join(
    f"WHEN fields[{pos}] IS NOT NULL AND {fit(f'fields[{pos}]', type_name)} IS NULL "
    + (f"AND fields[{pos}] != '-' " if name == "manager_id" else "")
    + f"THEN '{name}'"
    for pos, (name, type_name) in enumerate(_DECLARED_COLUMNS.items(), start=1)
)

BAD_LINES = f"""
WITH {CSV_FILE_CTES},
checked AS (
    SELECT *, len(fields)::INTEGER AS field_count,
           CASE WHEN len(fields) != 11 THEN NULL {_TYPE_MISMATCH_CASES} END AS bad_column
    FROM data_lines WHERE is_standard
)
SELECT download_id, line_no, line_text, field_count,
       CASE WHEN field_count < 11 THEN 'too_few_fields'
            WHEN field_count > 11 THEN 'too_many_fields' ELSE 'bad_value' END AS reason,
       bad_column
FROM checked WHERE field_count != 11 OR bad_column IS NOT NULL
"""

MERGED_COLUMNS = f"""
WITH {CSV_FILE_CTES},
used AS (
    SELECT download_id, names FROM headers JOIN fetched USING (download_id)
    WHERE list_unique(names) = len(names) AND list_contains(names, 'employee_id')
      AND NOT list_has_any(names, ['', 'id', 'date_created'])
),
used_lines AS (SELECT * FROM data_lines SEMI JOIN used USING (download_id)),
cells AS (SELECT unnest(names) AS column_name, unnest(fields) AS value FROM used_lines),
named AS (
    SELECT column_name, count(*) AS file_count
    FROM (SELECT unnest(names) AS column_name FROM used) GROUP BY ALL
)
SELECT column_name, file_count, count(value) AS value_count,
       (SELECT count(*) FROM used_lines) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value
FROM named LEFT JOIN cells USING (column_name) GROUP BY column_name, file_count
"""

UPSERTED_EMPLOYEES = f"""
WITH {CSV_FILE_CTES}, {CURRENT_EMPLOYEES_CTE},
incoming AS (
    SELECT * FROM (SELECT download_id, line_no, {typed_fields(EMPLOYEE_COLUMNS)}
                   FROM data_lines JOIN latest USING (download_id) WHERE is_standard)
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY updated_at DESC NULLS LAST, download_id DESC, line_no DESC) = 1
),
both_sides AS (
    SELECT {_COLUMN_LIST_SQL}, true AS is_stored FROM staff
    UNION ALL SELECT {_COLUMN_LIST_SQL}, false FROM incoming
)
SELECT {_COLUMN_LIST_SQL},
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER (PARTITION BY employee_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY updated_at DESC NULLS LAST, is_stored DESC) = 1
"""

SNAPSHOT_CHANGES = f"""
WITH {CSV_FILE_CTES},
steps AS (
    SELECT download_id,
           lag(download_id) OVER (PARTITION BY uri ORDER BY fetched_at, download_id) AS previous_id
    FROM fetched JOIN headers USING (download_id) WHERE is_standard
    QUALIFY previous_id IS NOT NULL
),
listed AS (
    SELECT download_id, {fit("fields[1]", "bigint")} AS employee_id, fields
    FROM data_lines WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, employee_id ORDER BY line_no DESC) = 1
),
newer AS (
    SELECT download_id, employee_id, fields AS new FROM listed JOIN steps USING (download_id)
),
older AS (
    SELECT steps.download_id, employee_id, fields AS old
    FROM listed JOIN steps ON listed.download_id = steps.previous_id
),
compared AS (
    SELECT *, list_filter({_COLUMN_NAMES}, lambda name, place:
                  place > 1 AND old[place] IS DISTINCT FROM new[place]) AS changed
    FROM newer FULL JOIN older USING (download_id, employee_id)
)
SELECT download_id, employee_id,
       CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN array_to_string(changed, ',') END AS changed_columns
FROM compared WHERE change_type != 'update' OR len(changed) > 0
"""

LANDED_FILES = f"""
WITH {CSV_FILE_CTES},
tried AS (
    SELECT uri, count(*) AS attempts,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
           last(http_status IS DISTINCT FROM 200 ORDER BY fetched_at, download_id) AS is_stale
    FROM csv_downloads GROUP BY uri
),
landed AS (
    SELECT uri, download_id, count(line_no) AS line_count,
           coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS byte_count
    FROM latest LEFT JOIN csv_lines USING (download_id) GROUP BY ALL
)
SELECT uri, attempts, failures, download_id, line_count, byte_count, is_stale
FROM tried LEFT JOIN landed USING (uri)
"""

HEADER_VALIDATION = f"""
WITH {CSV_FILE_CTES},
faults AS (
    SELECT download_id, names,
           [n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1][1] AS duplicated,
           [n FOR n IN names IF n IN ('id', 'date_created')][1] AS reserved,
           [n FOR n IN names IF NOT list_contains({_COLUMN_NAMES}, n)][1] AS unknown,
           [n FOR n IN {_COLUMN_NAMES} IF NOT list_contains(names, n)][1] AS absent
    FROM fetched LEFT JOIN headers USING (download_id)
)
SELECT download_id, coalesce(len(names), 0)::INTEGER AS column_count,
       CASE WHEN names IS NULL THEN 'no_header'
            WHEN list_contains(names, '') THEN 'empty_name'
            WHEN duplicated IS NOT NULL THEN 'duplicate_name'
            WHEN reserved IS NOT NULL THEN 'reserved_name'
            WHEN unknown IS NOT NULL THEN 'unknown_column'
            WHEN absent IS NOT NULL THEN 'missing_column'
            WHEN names != {_COLUMN_NAMES} THEN 'reordered' ELSE 'ok' END AS verdict,
       CASE WHEN verdict NOT IN ('no_header', 'empty_name')
            THEN coalesce(duplicated, reserved, unknown, absent) END AS offending_name
FROM faults
"""

FILE_SCHEMAS = f"""
WITH {CSV_FILE_CTES},
named AS (
    SELECT download_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers JOIN fetched USING (download_id)
),
cells AS (
    SELECT download_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
    FROM data_lines
),
typed AS (
    SELECT download_id, column_no::INTEGER AS column_no, column_name, count(value) AS value_count,
           {inferred_type("value")} AS inferred_type
    FROM named LEFT JOIN cells USING (download_id, column_no) GROUP BY ALL
)
SELECT *, CASE inferred_type WHEN 'int' THEN 'integer' WHEN 'double' THEN 'double precision'
               WHEN 'timestamp' THEN 'timestamp' ELSE 'text' END AS sink_type
FROM typed
"""

SCHEMA_DRIFT = f"""
WITH {CSV_FILE_CTES},
steps AS (
    SELECT uri, download_id, lag(download_id) OVER in_time AS previous_download_id,
           lag(names) OVER in_time AS old, names AS new
    FROM fetched JOIN headers USING (download_id)
    WINDOW in_time AS (PARTITION BY uri ORDER BY fetched_at, download_id)
),
placed AS (
    SELECT *, list_position(old, column_name) AS old_position,
           list_position(new, column_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(old || new)) AS column_name FROM steps WHERE old NOTNULL)
)
SELECT uri, download_id, previous_download_id, column_name,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed'
            ELSE 'moved' END AS change_type,
       old_position, new_position
FROM placed WHERE old_position IS DISTINCT FROM new_position
"""

REPEATED_DOWNLOADS = f"""
WITH {CSV_FILE_CTES},
contents AS (
    SELECT download_id, uri, fetched_at, list(line_text ORDER BY line_no) AS content
    FROM fetched JOIN csv_lines USING (download_id) GROUP BY ALL
)
SELECT download_id, first(download_id) OVER same AS original_download_id,
       len(content) AS line_count, uri = first(uri) OVER same AS same_uri
FROM contents
WINDOW same AS (PARTITION BY content ORDER BY fetched_at, download_id)
QUALIFY download_id != original_download_id
"""

DOWNLOAD_HEALTH = f"""
WITH {CSV_FILE_CTES},
ends AS (
    SELECT download_id, count(*) AS line_count,
           last(len({csv_fields("line_text")}) ORDER BY line_no) AS last_width
    FROM csv_lines LEFT JOIN headers USING (download_id)
    WHERE trim(line_text, ' ') != '' AND line_text IS DISTINCT FROM header GROUP BY download_id
),
sized AS (
    SELECT *, coalesce(line_count, 0) AS row_count,
           max(row_count) FILTER (len(names) > 1) OVER (
               PARTITION BY uri ORDER BY fetched_at, download_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most_rows_before
    FROM fetched LEFT JOIN headers USING (download_id) LEFT JOIN ends USING (download_id)
)
SELECT download_id, uri, row_count, most_rows_before,
       CASE WHEN header IS NULL THEN 'no_header' WHEN header LIKE '<%' THEN 'error_page'
            WHEN len(names) = 1 THEN 'single_column' WHEN row_count = 0 THEN 'no_rows'
            WHEN last_width < len(names) THEN 'cut_short'
            WHEN 2 * row_count < most_rows_before THEN 'shrunk' ELSE 'ok' END AS verdict
FROM sized
"""
