"""DuckDB reference SQL for the final results of ``streams``. Nondeterministic keys are omitted."""

from loadbay.plans.common_sql import (
    FIELDS,
    CSV_FILE_CTES,
    MESSAGE_CTES,
    CURRENT_EMPLOYEES_CTE,
    prepared_contacts,
    typed_fields,
)
from loadbay.schemas import EMPLOYEE_COLUMNS

UNSEEN_CONTACTS = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, msg_offset, {FIELDS} FROM valid WHERE is_unseen
"""

ARRIVED_CONTACTS = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, msg_offset, {FIELDS}
FROM decoded
QUALIFY reason IS NULL AND max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset)
    >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
"""

ROUTED_CONTACTS = f"""
WITH {prepared_contacts("outbound_contacts")}
SELECT {FIELDS}, count(*) AS copies FROM prepared WHERE is_sendable GROUP BY ALL
"""

DISTINCT_CONTACTS = f"""
WITH {MESSAGE_CTES}
SELECT DISTINCT {FIELDS} FROM valid
"""

LATEST_CONTACTS = f"""
WITH {MESSAGE_CTES}
SELECT email_key, name, address, phone,
       min(msg_ts) OVER (PARTITION BY email_key) AS first_seen, msg_ts AS last_seen
FROM valid WHERE email_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY email_key ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
"""

EMPLOYEE_MATCHES = f"""
WITH {MESSAGE_CTES}, {CURRENT_EMPLOYEES_CTE}
SELECT partition_id, msg_offset, count(employee_id) AS match_count,
       min(employee_id) AS employee_id, first(job_id ORDER BY employee_id) AS job_id
FROM valid LEFT JOIN staff ON email_key = lower(trim(staff.email, ' '))
GROUP BY partition_id, msg_offset
"""

WINDOW_METRICS = f"""
WITH {MESSAGE_CTES}
SELECT to_timestamp(floor(epoch(msg_ts) / 300) * 300) AS window_start, count(*) AS message_count,
       count(*) - count(reason) AS valid_count, count(reason) AS invalid_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM decoded GROUP BY ALL
"""

SENDER_SESSIONS = f"""
WITH {MESSAGE_CTES},
paused AS (
    SELECT msg_key, msg_ts,
           epoch_us(msg_ts) - lag(epoch_us(msg_ts)) OVER (PARTITION BY msg_key ORDER BY msg_ts)
               AS pause
    FROM decoded WHERE msg_key IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY msg_key ORDER BY msg_ts)
               AS session
    FROM paused
)
SELECT hex(msg_key) AS key_hex, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(*) AS message_count
FROM numbered GROUP BY msg_key, session
"""

DELIVERIES = f"""
WITH {MESSAGE_CTES}, {prepared_contacts("outbound_contacts")}
SELECT contact_id, count(msg_offset) AS match_count, min(msg_ts) AS first_msg_ts
FROM prepared LEFT JOIN decoded
    ON msg_value = encode(line_text) AND msg_ts BETWEEN created_at AND created_at + to_minutes(5)
GROUP BY contact_id
"""

DOWNLOAD_TOTALS = f"""
WITH {CSV_FILE_CTES}
SELECT download_id, count(*) AS row_count, count(DISTINCT employee_id) AS employee_count,
       max(salary) AS max_salary, max(updated_at) AS max_updated_at
FROM (SELECT download_id, {typed_fields(EMPLOYEE_COLUMNS)}
      FROM data_lines JOIN fetched USING (download_id) WHERE is_standard)
GROUP BY download_id
"""

PHASE_TOTALS = f"""
WITH {MESSAGE_CTES},
phased AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS clock,
           greatest(1 + partition_id % 3,
                    CASE WHEN clock >= TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN 3
                         WHEN clock >= TIMESTAMPTZ '2024-03-18 00:00:00+00' THEN 2
                         ELSE 1 END)::INTEGER AS phase_no
    FROM decoded
)
SELECT phase_no, partition_id, count(*) - count(reason) AS loaded_rows,
       count(reason) AS quarantined_rows,
       sum(IF(reason IS NULL, strlen(concat({FIELDS})), 0))::BIGINT AS loaded_bytes,
       max(msg_offset) AS last_offset
FROM phased WHERE is_unseen GROUP BY ALL
"""
