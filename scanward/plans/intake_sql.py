"""DuckDB reference queries for the intake plans that do not parse image headers or generate ids."""

from scanward.plans.common_sql import MESSAGES

_MANIFEST = """
cut AS (
    SELECT line_no, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS cells
    FROM manifest_lines WHERE trim(line_text, ' ') <> ''
),
manifest AS (
    SELECT line_no,
        [nullif(CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END, '') FOR c IN cells] AS fields
    FROM cut
)"""

MESSAGE_PARSE = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (published_at, payload) FROM messages
"""

MANIFEST_PARSE = f"""
WITH {_MANIFEST}
SELECT line_no, fields[1] AS image_index,
    CASE WHEN regexp_full_match(fields[2], '[0-9]{{1,9}}') THEN fields[2] END::INT AS follow_up,
    fields[3] AS patient_id, fields[4] AS patient_name,
    CASE WHEN regexp_full_match(fields[5], '[0-9]{{1,9}}') THEN fields[5] END::INT AS patient_age,
    fields[6] AS patient_sex, string_split(fields[7], '|') AS finding_labels
FROM manifest
"""

MANIFEST_FEED = f"""
WITH {_MANIFEST},
batched AS (SELECT *, (row_number() OVER (ORDER BY line_no) + 4) // 5 AS batch_no FROM manifest)
SELECT line_no, batch_no, fields[1] AS image_index, fields[3] AS patient_id,
    printf('batch_%03d/%s', batch_no, fields[1]) AS landed_path, octet_length(file_bytes) AS byte_length
FROM batched JOIN image_files ON file_path = '/imaging/inbox/' || fields[1]
"""
