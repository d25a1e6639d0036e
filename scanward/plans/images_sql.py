"""DuckDB reference queries for the image plans that do not require image decoding."""

from scanward.plans.common_sql import STORE_PATH

STORE_LISTING = r"""
WITH split AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$') AS name
    FROM image_files
)
SELECT folder, count(*) AS file_count,
    count(*) FILTER (regexp_matches(name, '\.(png|jpe?g)$', 'i')) AS image_count,
    sum(octet_length(file_bytes))::BIGINT AS total_bytes, min(name) AS first_name,
    max(modified_at) AS last_modified
FROM split
GROUP BY folder
"""

IMAGE_LOOKUP = f"""
WITH firsts AS (
    SELECT image_index, {STORE_PATH} AS file_path FROM predictions
    WHERE image_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY prediction_id) = 1
)
SELECT image_index, file_path,
    CASE WHEN file_path IS NULL THEN 'no_path' WHEN file_bytes IS NULL THEN 'no_file'
        WHEN octet_length(file_bytes) = 0 THEN 'empty_file' ELSE 'found' END AS status,
    nullif(octet_length(file_bytes), 0) AS byte_length,
    CASE WHEN octet_length(file_bytes) > 0 THEN sha256(file_bytes) END AS content_sha256
FROM firsts LEFT JOIN image_files USING (file_path)
"""

CAPTION_PROFILE = r"""
WITH lines AS (
    SELECT line_no,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS record
    FROM caption_lines WHERE regexp_matches(line_text, '\S')
),
fields AS (
    SELECT key,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type <> 'NULL' THEN lower(type) END AS json_type
    FROM lines, json_each(record)
    QUALIFY row_number() OVER (PARTITION BY line_no, key ORDER BY id DESC) = 1
)
SELECT key AS field_name, count(*) AS present_count, count(json_type) AS filled_count,
    list_sort(list_distinct(list(json_type))) AS json_types,
    (SELECT count(record) FROM lines) AS record_count,
    (SELECT count(*) - count(record) FROM lines) AS malformed_count
FROM fields
GROUP BY key
"""
