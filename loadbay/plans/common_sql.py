"""DuckDB SQL fragments shared by multiple queries."""

from loadbay.operators.repairs import (
    ADDRESS_PATTERN,
    EMAIL_PATTERN,
    NAME_PATTERN,
    PHONE_PATTERN,
)
from loadbay.schemas import EMPLOYEE_COLUMNS

FIELDS = "name, address, phone, email"
LOAD_TIME = "TIMESTAMPTZ '2024-04-02 00:00:00+00'"

_TYPE_PATTERNS = {
    "int": ("[+-]?[0-9]+", "INTEGER"),
    "bigint": ("[+-]?[0-9]+", "BIGINT"),
    "decimal": ("[+-]?0*[0-9]{1,38}", "HUGEINT"),
    "double": (r"[+-]?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?)?", "DOUBLE"),
    "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE"),
    "timestamp": (
        "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
        "TIMESTAMP",
    ),
    "boolean": ("[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]", "BOOLEAN"),
}


def fit(expr: str, type_name: str) -> str:
    """Return SQL that casts a string expression to the given type, yielding null if invalid."""
    if type_name == "string":
        return expr
    pattern, sql_type = _TYPE_PATTERNS[type_name]
    cast_expr = f"TRY_CAST(IF(regexp_full_match({expr}, '{pattern}'), {expr}, NULL) AS {sql_type})"
    return (
        f"({cast_expr} AT TIME ZONE 'UTC')" if type_name == "timestamp" else cast_expr
    )


def inferred_type(expr: str) -> str:
    """Return a SQL aggregate that infers the first type matching all non-null values."""
    when_clauses = " ".join(
        f"WHEN count({fit(expr, name)}) = count({expr}) THEN '{name}'"
        for name in _TYPE_PATTERNS
    )
    return f"CASE WHEN count({expr}) = 0 THEN 'string' {when_clauses} ELSE 'string' END"


def typed_fields(columns: dict[str, str]) -> str:
    """Return a SELECT list that maps ``fields`` to named, typed columns by position."""
    return ", ".join(
        f"{fit(f'fields[{pos}]', type_name)} AS {name}"
        for pos, (name, type_name) in enumerate(columns.items(), start=1)
    )


def csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into fields, keeping empty fields as ''."""
    return rf"""[
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"\\]|\\")*"|[^,]*),', 1)]"""


def prepared_contacts(table: str) -> str:
    """Return a CTE that normalizes and serializes contacts and flags those safe to publish."""
    return rf"""prepared AS (
    SELECT *, concat_ws(';', {FIELDS}) AS line_text,
           NOT regexp_matches(concat({FIELDS}), '[;\r\n]') AS is_sendable
    FROM (SELECT * REPLACE (
              coalesce(name, '') AS name, replace(coalesce(address, ''), chr(10), ' ') AS address,
              coalesce(phone, '') AS phone, coalesce(email, '') AS email)
          FROM {table})
)"""


def is_contact(parts: str) -> str:
    """Return a SQL predicate matching a list of name, one or more address parts, phone, email."""
    return f"""len({parts}) >= 4 AND regexp_full_match({parts}[1], '{NAME_PATTERN}')
    AND regexp_full_match({parts}[2], '{ADDRESS_PATTERN}') AND {parts}[-2] || {parts}[-1] != ''
    AND ({parts}[-2] = '' OR regexp_full_match({parts}[-2], '{PHONE_PATTERN}'))
    AND ({parts}[-1] = '' OR regexp_full_match({parts}[-1], '{EMAIL_PATTERN}'))
    AND len([piece FOR piece IN {parts}[3:-3] IF trim(piece, ' ') = '' OR contains(piece, '@')
             OR regexp_full_match(piece, '{ADDRESS_PATTERN}|{PHONE_PATTERN}')]) = 0"""


CURRENT_EMPLOYEES_CTE = """staff AS (
    SELECT * FROM emp_records WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
)"""

MESSAGE_CTES = """messages AS (SELECT DISTINCT * FROM topic_messages),
saved AS (
    SELECT topic, partition_id, max(last_offset) AS saved_offset FROM consumer_progress GROUP BY ALL
),
split AS (
    SELECT *, string_split(try(decode(msg_value)), ';') AS fields,
           msg_offset > coalesce(saved_offset, -1) AS is_unseen
    FROM messages LEFT JOIN saved USING (topic, partition_id)
    WHERE topic = 'transactions'
),
decoded AS (
    SELECT *, fields[1] AS name, fields[2] AS address, fields[3] AS phone, fields[4] AS email,
           nullif(nullif(lower(trim(fields[4], ' ')), ''), 'noreply@example.com') AS email_key,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN fields IS NULL THEN 'invalid_utf8'
                WHEN len(fields) < 4 THEN 'too_few_fields'
                WHEN len(fields) > 4 THEN 'too_many_fields' END AS reason
    FROM split
),
valid AS (SELECT * FROM decoded WHERE reason IS NULL)"""

CSV_FILE_CTES = f"""headers AS (
    SELECT download_id, line_text AS header, {csv_fields("lower(line_text)")} AS names,
           lower(line_text) = '{",".join(EMPLOYEE_COLUMNS)}' AS is_standard
    FROM csv_lines WHERE line_no = 1 AND line_text != ''
),
data_lines AS (
    SELECT *, [nullif(text, '') FOR text IN {csv_fields("line_text")}] AS fields
    FROM csv_lines JOIN headers USING (download_id)
    WHERE trim(line_text, ' ') != '' AND line_text != header
),
fetched AS (SELECT * FROM csv_downloads WHERE http_status = 200),
latest AS (
    SELECT * FROM fetched
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, download_id DESC) = 1
)"""
