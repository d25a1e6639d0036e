"""DuckDB queries for the results store plans."""

from scanward.plans.common_sql import CASES, FINDINGS, FINITE_AGE, MESSAGES, STORE_PATH
from scanward.plans.examinations_sql import MARK_OUTCOMES

PREDICTION_ARCHIVE = f"""
WITH {CASES}
SELECT prediction_id, to_timestamp(created) AS created_at,
    DATE '1970-01-01' + (created // 86400)::INT AS ingest_date, image_index, patient_id, {FINITE_AGE},
    done AS examined, len(findings)::INT AS finding_count, CASE WHEN has_findings THEN level END AS top_level,
    top_disease
FROM cases
"""

ARCHIVE_HEAD = f"""
WITH {CASES}
SELECT prediction_id, DATE '1970-01-01' + (created // 86400)::INT AS ingest_date, image_index, label_state,
    [f.disease FOR f IN findings] AS diseases
FROM cases
ORDER BY created NULLS LAST, prediction_id LIMIT 10
"""

SEVERITY_REGRADE = f"""
WITH {FINDINGS},
rules AS (SELECT disease AS name, arg_max(severity_level, line_no) AS listed FROM severity_rules GROUP BY ALL),
leading_now AS (
    SELECT prediction_id, coalesce(disease, 'Unknown') AS new_disease,
        coalesce(listed, severity_level, 0) AS new_level
    FROM findings LEFT JOIN rules ON name = coalesce(disease, 'Unknown')
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY new_level DESC, coalesce(probability, 0) DESC, finding_no
    ) = 1
)
SELECT prediction_id, top_disease AS old_disease, level AS old_level, new_disease, new_level
FROM cases JOIN leading_now USING (prediction_id)
WHERE top_disease <> new_disease OR level <> new_level
"""

COLLAPSE_REPLAYED_PREDICTIONS = f"""
WITH {CASES}
SELECT image_index, count(*) AS copies,
    coalesce(min(prediction_id) FILTER (level <> -1), min(prediction_id)) AS kept_id,
    count(DISTINCT predicted_label) AS distinct_labels, bool_or(done) AS examined,
    min(examined_at) FILTER (done) AS examined_at
FROM cases
WHERE image_index IS NOT NULL
GROUP BY image_index
HAVING count(*) > 1
"""

UNSCORED_MESSAGES = f"""
WITH {MESSAGES}
SELECT image_index, count(*) OVER (PARTITION BY image_index) AS message_count, msg_offset AS first_offset,
    published_at, hdfs_path
FROM messages ANTI JOIN predictions USING (image_index)
WHERE image_index <> ''
QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY msg_offset) = 1
"""

ORPHAN_IMAGES = f"""
WITH {MESSAGES},
referred_to AS (SELECT {STORE_PATH} AS file_path FROM messages UNION SELECT {STORE_PATH} FROM predictions)
SELECT file_path, modified_at, octet_length(file_bytes) AS byte_length
FROM image_files ANTI JOIN referred_to USING (file_path)
WHERE starts_with(file_path, '/imaging/images/')
"""

SCORING_FAILURES_BY_HOUR = f"""
WITH {CASES},
timed AS (SELECT * FROM cases WHERE created IS NOT NULL),
attempts AS (
    SELECT *,
        EXISTS (
            SELECT 1 FROM timed AS later
            WHERE later.image_index = timed.image_index AND later.prediction_id > timed.prediction_id
                AND later.has_findings AND later.level <> -1
        ) AS made_good
    FROM timed
)
SELECT to_timestamp(created // 3600 * 3600) AS hour_start, count(*) AS case_count,
    count(*) FILTER (level = -1) AS failed_count, count(*) FILTER (NOT has_findings) AS unlabelled_count,
    count(*) FILTER (level = -1 AND made_good) AS recovered_count, failed_count / case_count AS failure_rate
FROM attempts
GROUP BY hour_start
"""

STORE_AS_OF = """
WITH marks AS (
    SELECT * FROM examined_marks
    WHERE regexp_full_match(prediction_id, '[0-9a-fA-F]{24}') AND epoch(marked_at) <= epoch(TIMESTAMP '2024-01-16')
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY marked_at DESC, mark_id DESC) = 1
)
SELECT p.* REPLACE (
    coalesce(m.examined, p.examined) AS examined,
    CASE WHEN m.examined IS NULL THEN p.examined_at WHEN m.examined THEN m.marked_at END AS examined_at
)
FROM predictions AS p LEFT JOIN marks AS m USING (prediction_id)
"""

STORE_NET_CHANGES = """
WITH marks AS (
    SELECT DISTINCT *, epoch(marked_at) > epoch(TIMESTAMP '2024-01-16') AS is_new
    FROM examined_marks
    WHERE regexp_full_match(prediction_id, '[0-9a-fA-F]{24}') AND epoch(marked_at) <= epoch(TIMESTAMP '2024-01-31')
),
touched AS (
    SELECT prediction_id, count(*) FILTER (is_new) AS record_count,
        last(examined ORDER BY marked_at, mark_id) AS new_flag, max(marked_at) AS new_time,
        last(examined ORDER BY marked_at, mark_id) FILTER (NOT is_new) AS old_flag,
        max(marked_at) FILTER (NOT is_new) AS old_time
    FROM marks
    GROUP BY prediction_id
    HAVING record_count > 0
),
compared AS (
    SELECT prediction_id, patient_id,
        CASE WHEN new_flag != coalesce(old_flag, p.examined, false) THEN IF(new_flag, 'examined', 'reopened')
            WHEN new_flag AND new_time IS DISTINCT FROM coalesce(old_time, p.examined_at) THEN 'reexamined'
        END AS change,
        new_flag AS examined, CASE WHEN new_flag THEN new_time END AS examined_at, predicted_label, record_count
    FROM predictions AS p JOIN touched USING (prediction_id)
)
SELECT * FROM compared WHERE change IS NOT NULL
"""

# Replay each patient ID's requests sequentially against its list of current records.
STORE_CHANGE_HISTORY = f"""
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY requested_at, request_id) AS step
    FROM (SELECT DISTINCT * FROM patient_requests)
    WHERE request_kind = 'delete' OR request_kind = 'create' AND patient_name IS NOT NULL
        AND coalesce(patient_age, 0) BETWEEN 0 AND 150 AND coalesce(patient_sex, '') IN ('M', 'F', '')
),
replay(patient_id, step, records, action, document_id) AS (
    SELECT patient_id, 0::BIGINT, coalesce(list(record_id ORDER BY record_id) FILTER (record_id IS NOT NULL), []),
        NULL::VARCHAR, NULL::VARCHAR
    FROM (SELECT DISTINCT patient_id FROM requests) LEFT JOIN patients USING (patient_id)
    GROUP BY patient_id
    UNION ALL
    SELECT r.patient_id, r.step,
        CASE WHEN request_kind = 'delete' THEN records[2:] WHEN len(records) = 0 THEN ['request:' || request_id]
            ELSE records END,
        IF(request_kind = 'delete', 'delete', 'insert'),
        CASE WHEN request_kind = 'delete' THEN records[1] WHEN len(records) = 0 THEN 'request:' || request_id END
    FROM replay JOIN requests AS r ON r.patient_id = replay.patient_id AND r.step = replay.step + 1
),
versions AS (
    SELECT 'predictions' AS collection, prediction_id AS document_id, 'stored' AS action, patient_id, examined,
        examined_at
    FROM predictions
    UNION ALL BY NAME
    SELECT 'predictions' AS collection, m.prediction_id AS document_id, 'update' AS action, patient_id, m.examined,
        CASE WHEN m.examined THEN marked_at END AS examined_at, marked_at AS valid_from, mark_id AS serial
    FROM (SELECT DISTINCT * FROM examined_marks) AS m JOIN predictions USING (prediction_id)
    WHERE mark_id IN (SELECT mark_id FROM ({MARK_OUTCOMES}) WHERE outcome = 'updated')
    UNION ALL BY NAME
    SELECT 'patients' AS collection, record_id AS document_id, 'stored' AS action, patient_id FROM patients
    UNION ALL BY NAME
    SELECT 'patients' AS collection, document_id, action, patient_id, requested_at AS valid_from, request_id AS serial
    FROM replay JOIN requests USING (patient_id, step)
    WHERE document_id IS NOT NULL
)
SELECT * EXCLUDE (serial), count(serial) OVER in_time AS version_no, lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY collection, document_id ORDER BY valid_from NULLS FIRST, serial)
"""
