"""DuckDB reference SQL for the queries in ``topics``."""

from loadbay.plans.common_sql import FIELDS, LOAD_TIME, MESSAGE_CTES, is_contact

NEXT_BATCH = rf"""
WITH {MESSAGE_CTES},
batch AS (
    SELECT * FROM decoded WHERE is_unseen
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) <= 20
)
SELECT partition_id, msg_offset, {FIELDS}
FROM batch WHERE reason IS NULL AND NOT regexp_matches(concat({FIELDS}), '[\r\n]')
"""

STORED_BACKLOG = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, count(*) - count(reason) AS loaded_rows, count(reason) AS quarantined_rows,
       coalesce(sum(strlen(concat({FIELDS}))) FILTER (reason IS NULL), 0)::BIGINT AS loaded_bytes,
       max(msg_offset) AS last_offset
FROM decoded WHERE is_unseen GROUP BY partition_id
"""

STRICT_LOAD_PROGRESS = f"""
WITH {MESSAGE_CTES},
marked AS (
    SELECT *, count(reason) OVER (PARTITION BY partition_id ORDER BY msg_offset) = 0 AS is_loaded
    FROM decoded WHERE is_unseen
)
SELECT partition_id, count(*) FILTER (is_loaded) AS loaded_rows,
       coalesce(max(msg_offset) FILTER (is_loaded), max(saved_offset), -1) AS last_offset,
       min(msg_offset) FILTER (NOT is_loaded) AS blocked_offset,
       arg_min(reason, msg_offset) FILTER (NOT is_loaded) AS reason
FROM marked GROUP BY partition_id
"""

REPLAYED_MESSAGES = f"""
WITH {MESSAGE_CTES},
clocked AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS clock FROM decoded
)
SELECT partition_id, msg_offset, msg_ts, {FIELDS}
FROM clocked
WHERE reason IS NULL
  AND clock >= TIMESTAMPTZ '2024-03-11 00:00:00+00' AND clock < TIMESTAMPTZ '2024-03-25 00:00:00+00'
"""

REJECTED_MESSAGES = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, msg_offset, hex(msg_value) AS value_hex, reason,
       len(fields)::INTEGER AS field_count
FROM decoded WHERE reason IS NOT NULL
"""

REPAIRED_RECORDS = f"""
WITH {MESSAGE_CTES},
broken AS (
    SELECT partition_id, msg_offset, array_to_string(fields, ';') AS text,
           instr(text[2:], '"') + 1 AS closing,
           text LIKE '"%' AND closing > 2 AND text[closing + 1] = ';' AS is_quoted
    FROM decoded WHERE len(fields) != 4
),
readings AS (
    SELECT *, 'trailing_delimiter' AS repair, string_split(rtrim(text, ';'), ';') AS parts
    FROM broken WHERE text LIKE '%;'
    UNION ALL
    SELECT *, 'quoted_name', [text[2:closing - 1]] || string_split(text[closing + 2:], ';')
    FROM broken WHERE is_quoted
    UNION ALL
    SELECT *, 'delimiter_in_address', string_split(text, ';') FROM broken WHERE NOT is_quoted
    UNION ALL
    SELECT *, 'comma_delimited', string_split(text, ',')
    FROM broken WHERE NOT regexp_matches(text, '[;"]')
)
SELECT partition_id, msg_offset, repair, parts[1] AS name,
       replace(array_to_string(parts[2:-3], ';'), ';', IF(repair = 'comma_delimited', ',', ';'))
           AS address,
       parts[-2] AS phone, parts[-1] AS email
FROM readings WHERE {is_contact("parts")}
QUALIFY count(*) OVER (PARTITION BY partition_id, msg_offset) = 1
"""

GROUP_TABLES = f"""
WITH {MESSAGE_CTES},
rewound AS (
    SELECT topic, partition_id, min(last_offset) AS lowest FROM consumer_progress GROUP BY ALL
)
SELECT 'kafka_connection' AS group_name, partition_id, msg_offset, IF(is_unseen, 1, 2) AS run_no,
       {FIELDS}
FROM valid LEFT JOIN rewound USING (topic, partition_id) WHERE msg_offset > coalesce(lowest, -1)
UNION ALL
SELECT 'audit', partition_id, msg_offset, 1, {FIELDS} FROM valid WHERE msg_offset > 19
"""

LENIENT_RECORDS = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, msg_offset, {FIELDS},
       CASE WHEN len(fields) > 4 THEN array_to_string(fields[5:], ';') END AS dropped_text
FROM decoded WHERE len(fields) >= 4
"""

ARCHIVED_MESSAGES = """
SELECT DISTINCT topic, partition_id, msg_offset, msg_ts,
       (msg_ts AT TIME ZONE 'UTC')::DATE AS msg_date,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM topic_messages
"""

PLANNED_BATCHES = f"""
WITH {MESSAGE_CTES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) + 19) // 20
               AS batch_no
    FROM decoded WHERE is_unseen
)
SELECT partition_id, batch_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       {LOAD_TIME} + to_minutes(5 * (batch_no - 1)) AS run_at
FROM numbered GROUP BY partition_id, batch_no
"""

_PARTITION_CTES = """partitions AS (
    SELECT topic, partition_id, saved_offset AS marker, coalesce(saved_offset, -1) AS saved_offset,
           end_offset
    FROM saved
    FULL JOIN (SELECT topic, partition_id, max(msg_offset) AS end_offset FROM messages GROUP BY ALL)
    USING (topic, partition_id)
),
backlog AS (
    SELECT messages.*,
           row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS place
    FROM messages JOIN partitions USING (topic, partition_id) WHERE msg_offset > saved_offset
)"""

ADVANCED_PROGRESS = f"""
WITH {MESSAGE_CTES}, {_PARTITION_CTES}
SELECT topic, partition_id, saved_offset AS old_offset, count(msg_offset) AS record_count,
       coalesce(max(msg_offset), saved_offset) AS new_offset
FROM partitions LEFT JOIN (SELECT * FROM backlog WHERE place <= 20) USING (topic, partition_id)
GROUP BY topic, partition_id, saved_offset
"""

CONSUMER_LAG = f"""
WITH {MESSAGE_CTES}, {_PARTITION_CTES}
SELECT topic, partition_id, saved_offset, end_offset, count(msg_offset) AS lag_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS lag_bytes,
       min(msg_ts) AS oldest_unseen_ts,
       CASE WHEN end_offset IS NULL THEN 'no_messages' WHEN marker IS NULL THEN 'never_read'
            WHEN marker > end_offset THEN 'ahead' WHEN marker = end_offset THEN 'caught_up'
            ELSE 'behind' END AS state
FROM partitions LEFT JOIN backlog USING (topic, partition_id)
GROUP BY topic, partition_id, saved_offset, end_offset, marker
"""

OFFSET_REWINDS = """
SELECT topic, partition_id, later.saved_at, later.last_offset,
       max(earlier.last_offset) AS reached_offset,
       reached_offset - later.last_offset AS rewound_offsets
FROM consumer_progress later JOIN consumer_progress earlier USING (topic, partition_id)
WHERE earlier.saved_at < later.saved_at AND earlier.last_offset > later.last_offset
GROUP BY topic, partition_id, later.saved_at, later.last_offset
"""

DAILY_LOAD_LATENCY = f"""
WITH {MESSAGE_CTES},
covered AS (
    SELECT DISTINCT topic, partition_id, last_offset AS msg_offset,
           min(saved_at) OVER (PARTITION BY topic, partition_id ORDER BY last_offset DESC)
               AS taken_at
    FROM consumer_progress
),
timed AS (
    SELECT messages.topic, msg_ts,
           (epoch_us(taken_at) - epoch_us(least(msg_ts, taken_at))) / 1e6 AS wait
    FROM messages ASOF LEFT JOIN covered
        ON messages.topic = covered.topic AND messages.partition_id = covered.partition_id
       AND messages.msg_offset <= covered.msg_offset
)
SELECT topic, (msg_ts AT TIME ZONE 'UTC')::DATE AS msg_date, count(wait) AS taken_count,
       count(*) - count(wait) AS waiting_count, count(*) FILTER (wait > 300) AS over_5_minutes,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM timed GROUP BY ALL
"""

OFFSET_ANOMALIES = """
WITH counted AS (
    SELECT topic, partition_id, msg_offset, count(*) AS copies FROM topic_messages GROUP BY ALL
),
runs AS (
    SELECT *, msg_offset - rank() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS run
    FROM counted WHERE copies > 1
)
SELECT topic, partition_id, 'missing' AS kind,
       lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) + 1
           AS first_offset,
       msg_offset - 1 AS last_offset, 0::BIGINT AS extra_rows
FROM counted QUALIFY first_offset <= last_offset
UNION ALL
SELECT topic, partition_id, 'redelivered', min(msg_offset), max(msg_offset), sum(copies - 1)::BIGINT
FROM runs GROUP BY topic, partition_id, run
"""

LATENESS = f"""
WITH {MESSAGE_CTES},
timed AS (
    SELECT topic, partition_id,
           max(epoch_us(msg_ts)) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               - epoch_us(msg_ts) AS lateness
    FROM messages
)
SELECT topic, partition_id, count(*) AS message_count, count(*) FILTER (lateness > 0) AS late_count,
       count(*) FILTER (lateness > 300000000) AS over_5_minutes,
       count(*) FILTER (lateness > 86400000000) AS over_1_day, max(lateness) AS max_lateness_us
FROM timed GROUP BY ALL
"""

UNRECONCILED_CONTACTS = f"""
WITH {MESSAGE_CTES},
sent AS (SELECT {FIELDS}, count(*) AS sent FROM valid WHERE NOT is_unseen GROUP BY ALL),
stored AS (
    SELECT coalesce(name, '') AS name, coalesce(address, '') AS address,
           coalesce(phone, '') AS phone, coalesce(email, '') AS email, count(*) AS stored
    FROM contact_records GROUP BY ALL
)
SELECT {FIELDS}, coalesce(sent.sent, 0) AS message_count, coalesce(stored.stored, 0) AS row_count,
       CASE WHEN row_count < message_count THEN 'lost' WHEN message_count = 0 THEN 'no_message'
            ELSE 'duplicated' END AS finding
FROM sent FULL JOIN stored USING ({FIELDS}) WHERE message_count != row_count
"""

KEY_SNAPSHOT = f"""
WITH {MESSAGE_CTES}
SELECT partition_id, hex(msg_key) AS key_hex, msg_offset, {FIELDS},
       count(msg_value) OVER (PARTITION BY partition_id, msg_key) AS version_count
FROM decoded WHERE msg_key IS NOT NULL AND (reason IS NULL OR msg_value IS NULL)
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY partition_id, msg_key) AND reason IS NULL
"""

HOT_KEYS = """
SELECT topic, hex(msg_key) AS key_hex, count(*) AS delivery_count,
       (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_deliveries
FROM topic_messages WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key QUALIFY delivery_count * 500 >= topic_deliveries
"""

EXACT_DISTINCT_CONTACTS = f"""
WITH {MESSAGE_CTES},
dated AS (
    SELECT email_key, (msg_ts AT TIME ZONE 'UTC')::DATE AS msg_date,
           min(msg_date) OVER (PARTITION BY email_key) AS first_date
    FROM valid WHERE email_key IS NOT NULL
)
SELECT msg_date, count(*) AS message_count, count(DISTINCT email_key) AS day_contacts,
       (sum(count(DISTINCT email_key) FILTER (msg_date = first_date))
           OVER (ORDER BY msg_date))::BIGINT AS contacts_to_date
FROM dated GROUP BY msg_date
"""

SIZE_PERCENTILES = f"""
WITH {MESSAGE_CTES},
sorted AS (
    SELECT topic, partition_id, count(*) AS n, list_sort(list(octet_length(msg_value))) AS sizes
    FROM messages WHERE msg_value IS NOT NULL GROUP BY ALL
)
SELECT topic, partition_id, n AS message_count, sizes[n] AS max_bytes,
       sizes[(50 * n + 99) // 100] AS p50_bytes, sizes[(95 * n + 99) // 100] AS p95_bytes,
       sizes[(99 * n + 99) // 100] AS p99_bytes
FROM sorted
"""
