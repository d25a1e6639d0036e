"""Common table expressions shared by the plans' DuckDB reference queries.

The queries favour readability over performance: they use whole-table windows and pairwise joins freely.
"""

AS_OF_SECOND = "epoch(TIMESTAMP '2024-01-31')::BIGINT"

CASES = f"""
documents AS (
    SELECT *,
        CASE WHEN json_valid(predicted_label) THEN predicted_label END::JSON AS document,
        CASE WHEN regexp_full_match(prediction_id, '[0-9a-fA-F]{{24}}')
            THEN TRY_CAST('0x' || prediction_id[:8] AS BIGINT) END AS created
    FROM predictions
),
classified AS (
    SELECT *,
        CASE WHEN coalesce(predicted_label, '') = '' THEN 'missing'
            WHEN json_type(document) = 'OBJECT' THEN 'object'
            WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'array'
            ELSE 'broken' END AS label_state
    FROM documents
),
parsed AS (
    SELECT *,
        from_json(
            CASE label_state WHEN 'array' THEN predicted_label
                WHEN 'object' THEN '[' || predicted_label || ']' ELSE '[]' END,
            '[{{"disease": "VARCHAR", "probability": "DOUBLE", "severity_level": "INTEGER",
                "description": "VARCHAR"}}]'
        ) AS findings
    FROM classified
),
cases AS (
    SELECT *,
        len(findings) > 0 AS has_findings,
        coalesce(findings[1].severity_level, 0) AS level,
        CASE WHEN len(findings) > 0 THEN coalesce(findings[1].disease, 'Unknown') END AS top_disease,
        coalesce(examined, false) AS done,
        coalesce({AS_OF_SECOND} - created, 0) AS waited,
        (level * 1000 + floor((waited + 36) / 72)) / 100 AS priority_score,
        floor((waited + 180) / 360) / 10 AS hours_waiting,
        DATE '1970-01-01' + ((created + 7 * 3600) // 86400)::INT AS local_day,
        CASE label_state WHEN 'empty' THEN 'No Finding' WHEN 'broken' THEN 'Error'
            ELSE top_disease END AS shown_disease
    FROM parsed
)"""

FINDINGS = f"""{CASES},
findings AS (
    SELECT prediction_id, generate_subscripts(findings, 1)::INT AS finding_no,
        unnest(findings, recursive := true)
    FROM cases
)"""

FIRST_RECORDS = """
first_records AS (
    SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY record_id) = 1
)"""

LATEST_MARKS = """
latest_marks AS (
    SELECT *, count(*) OVER (PARTITION BY prediction_id) AS mark_count
    FROM (SELECT DISTINCT * FROM examined_marks)
    WHERE regexp_full_match(prediction_id, '[0-9a-fA-F]{24}')
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY marked_at DESC, mark_id DESC) = 1
)"""

MESSAGES = r"""
bodies AS (
    SELECT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END::JSON AS body
    FROM scan_messages
),
messages AS (
    SELECT msg_offset, published_at, payload, body IS NULL AS malformed,
        body ->> '/Image Index' AS image_index,
        body ->> '/Follow-up #' AS follow_up,
        body ->> '/Patient ID' AS patient_id,
        body ->> '/Patient Name' AS patient_name,
        CASE WHEN json_type(body, '/Patient Age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '/Patient Age' AS INT) END AS patient_age,
        body ->> '/Patient Sex' AS patient_sex,
        body ->> '/hdfs_path' AS hdfs_path
    FROM bodies
)"""

FINITE_AGE = "CASE WHEN isfinite(patient_age) THEN patient_age END AS patient_age"
STORE_PATH = "regexp_replace(nullif(hdfs_path, ''), '^hdfs://[^/]+', '')"
