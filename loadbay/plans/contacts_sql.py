"""DuckDB reference SQL for the queries in ``contacts``. Nondeterministic keys are omitted."""

from loadbay.plans.common_sql import (
    FIELDS,
    LOAD_TIME,
    MESSAGE_CTES,
    is_contact,
    prepared_contacts,
)

PUBLISHED_CONTACTS = f"""
WITH {prepared_contacts("outbound_contacts")}
SELECT 'transactions' AS topic, 0::BIGINT AS partition_id,
       row_number() OVER (ORDER BY contact_id) - 1 AS msg_offset,
       'raw' AS key_text, line_text AS value_text
FROM prepared WHERE is_sendable
"""

UNENCODABLE_FIELDS = f"""
SELECT contact_id, field_name, field_value, contains(field_value, ';') AS has_delimiter,
       contains(field_value, chr(13))
           OR (field_name != 'address' AND contains(field_value, chr(10))) AS has_line_break
FROM outbound_contacts UNPIVOT (field_value FOR field_name IN ({FIELDS}))
WHERE has_delimiter OR has_line_break
"""

CONTACTS_AFTER_STAGED_LOAD = f"""
SELECT date_created, {FIELDS} FROM contact_records
UNION ALL
SELECT {LOAD_TIME}, fields[1], fields[2], fields[3], fields[4]
FROM (SELECT string_split(line_text, ';') AS fields FROM staged_lines) WHERE len(fields) >= 4
"""

REJOINED_RECORDS = f"""
SELECT file_id, line_no, head[1] AS name, head[2] || ' ' || tail[1] AS address,
       tail[2] AS phone, tail[3] AS email
FROM (SELECT *, string_split(line_text, ';') AS head, lead(head) OVER in_file AS tail,
             lead(line_no) OVER in_file AS next_no
      FROM staged_lines WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no))
WHERE len(head) = 2 AND len(tail) = 3 AND next_no = line_no + 1
    AND regexp_matches(tail[1], '[0-9]') AND {is_contact("(head || tail)")}
"""

_CONTENT = "[coalesce(field, '') FOR field IN [name, address, phone, email]] AS content"

TRACED_CONTACTS = f"""
WITH {MESSAGE_CTES},
stored AS (
    SELECT *, {_CONTENT},
           row_number() OVER (PARTITION BY content ORDER BY date_created DESC, id DESC) AS place
    FROM contact_records
),
sent AS (
    SELECT *, {_CONTENT}, row_number() OVER (
        PARTITION BY content ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) AS place
    FROM valid WHERE NOT is_unseen
)
SELECT date_created, stored.name, stored.address, stored.phone, stored.email,
       topic, partition_id, msg_offset, IF(topic IS NULL, 'unpaired', 'paired') AS origin
FROM stored LEFT JOIN sent USING (content, place)
UNION ALL
SELECT {LOAD_TIME}, {FIELDS}, topic, partition_id, msg_offset, 'restored'
FROM sent ANTI JOIN stored USING (content, place)
"""

ERASED_ROWS = f"""
WITH {MESSAGE_CTES},
covered AS (
    SELECT email_key, min(request.msg_ts) AS requested_at
    FROM valid JOIN messages AS request USING (topic, partition_id, msg_key)
    WHERE request.msg_value IS NULL AND msg_key != 'raw'::BLOB
        AND valid.msg_offset < request.msg_offset AND contains(email_key, '@')
    GROUP BY email_key
),
held AS (
    SELECT 'contact_records' AS table_name, id AS row_id, 0 AS line_no, email FROM contact_records
    UNION ALL
    SELECT 'outbound_contacts', contact_id, 0, email FROM outbound_contacts
    UNION ALL
    SELECT 'staged_lines', file_id, line_no, string_split(line_text, ';')[4] FROM staged_lines
)
SELECT table_name, row_id, line_no, requested_at
FROM held JOIN covered ON lower(trim(email, ' ')) = email_key
"""

EXPORTED_LINES = f"""
WITH {prepared_contacts("contact_records")}
SELECT line_text FROM prepared WHERE is_sendable
"""

SURROGATE_KEYS = f"""
WITH timed AS (
    SELECT contact_id,
           CASE WHEN created_at < TIMESTAMPTZ '2024-03-18 00:00:00+00'
                THEN TIMESTAMPTZ '2024-03-18 00:00:00+00' ELSE {LOAD_TIME} END AS date_created
    FROM outbound_contacts
)
SELECT contact_id,
       (SELECT coalesce(max(id), 0) FROM contact_records)
           + row_number() OVER (ORDER BY date_created, contact_id) AS id,
       date_created
FROM timed
"""

DEDUPLICATED_CONTACTS = f"""
SELECT id, date_created, {FIELDS}, count(*) OVER copies - 1 AS removed_rows
FROM contact_records
WINDOW copies AS (PARTITION BY {FIELDS})
QUALIFY id = min(id) OVER copies
"""


def _normalize_whitespace(expr: str) -> str:
    return rf"nullif(trim(regexp_replace({expr}, '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '')"


_PHONE_KEY = """nullif(nullif(
    regexp_extract(regexp_replace(regexp_extract(phone, '^[^xX]*'), '[^0-9]', '', 'g'), '.{10}$'),
    ''), '0000000000')"""

STANDARDIZED_CONTACTS = f"""
SELECT id, {_normalize_whitespace("name")} AS name_clean, {_normalize_whitespace("address")} AS address_clean,
       nullif(regexp_extract(address_clean, '(^| )([0-9]{{5}})$', 2), '') AS postal_code,
       {_PHONE_KEY} AS phone_digits,
       nullif(nullif(regexp_extract(lower({_normalize_whitespace("email")}), '^[^ @]+@[^ @]+$'), ''),
              'noreply@example.com') AS email_clean
FROM contact_records
"""

_CLUSTER_CTES = f"""RECURSIVE keyed AS (
    SELECT *, {_PHONE_KEY} AS phone_key,
           CASE WHEN contains(email, '@')
                THEN nullif(lower(trim(email, ' ')), 'noreply@example.com') END AS email_key
    FROM contact_records
),
links AS (
    SELECT id, min(id) OVER (PARTITION BY email_key) AS other FROM keyed WHERE email_key NOTNULL
    UNION
    SELECT id, min(id) OVER (PARTITION BY phone_key) FROM keyed WHERE phone_key NOTNULL
),
edges AS (SELECT id, other FROM links UNION SELECT other, id FROM links),
reached(id, origin) AS (
    SELECT id, id FROM keyed WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN edges USING (id) WHERE other > origin
),
clustered AS (
    SELECT * FROM keyed
    JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
)"""

IDENTITY_CLUSTERS = f"""
WITH {_CLUSTER_CTES}
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clustered
"""

GOLDEN_RECORDS = f"""
WITH {_CLUSTER_CTES}
SELECT cluster_id AS master_id, count(*) AS row_count, max(date_created) AS last_loaded_at,
       last(name ORDER BY date_created, id) FILTER (trim(name, ' ') != '') AS name,
       last(address ORDER BY date_created, id) FILTER (trim(address, ' ') != '') AS address,
       last(phone ORDER BY date_created, id) FILTER (phone_key NOTNULL) AS phone,
       last(email ORDER BY date_created, id) FILTER (email_key NOTNULL) AS email
FROM clustered GROUP BY cluster_id
"""

# This compares all pairs, so it is only suitable for small tables.
TYPO_PAIRS = """
WITH profiles AS (
    SELECT min(id) AS id, replace(lower(name), chr(10), ' ') AS who,
           replace(lower(address), chr(10), ' ') AS place
    FROM contact_records WHERE name != '' AND address != '' GROUP BY ALL
),
lettered AS MATERIALIZED (
    SELECT *, length(who || place) AS size,
           list_distinct(string_split(who || place, '')) AS letters,
           list_bit_or([1::BIGINT << (unicode(letter) % 61) FOR letter IN letters]) AS letter_bits
    FROM profiles
),
-- An edit removes at most one letter from a text's set of letters, and adds at most one.
similar_ids AS MATERIALIZED (
    SELECT a.id AS a_id, b.id AS b_id FROM lettered a JOIN lettered b ON a.id < b.id
    WHERE abs(a.size - b.size) <= 2 AND bit_count(xor(a.letter_bits, b.letter_bits)) <= 4
),
candidates AS (
    SELECT a, b, array_to_string(list_distinct(a.letters || b.letters), '') AS alphabet
    FROM similar_ids JOIN lettered a ON a.id = a_id JOIN lettered b ON b.id = b_id
),
-- levenshtein counts bytes, so each pair is first spelled in letters of one byte.
single_bytes AS (SELECT string_agg(chr(code::INTEGER), '') AS bytes FROM range(1, 128) AS t(code))
SELECT a.id AS left_id, b.id AS right_id,
       (levenshtein(translate(a.who, alphabet, bytes), translate(b.who, alphabet, bytes))
        + levenshtein(translate(a.place, alphabet, bytes), translate(b.place, alphabet, bytes))
       )::INTEGER AS distance
FROM (SELECT *, (SELECT bytes FROM single_bytes) AS bytes FROM candidates) WHERE distance <= 2
"""
