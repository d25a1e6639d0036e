"""DuckDB queries for the patient registry plans."""

from scanward.plans.common_sql import CASES, FIRST_RECORDS

PATIENT_DIRECTORY = """
SELECT row_number() OVER (ORDER BY created_at DESC, record_id DESC)::INT AS row_no,
    record_id, patient_id, patient_name, created_at,
    (SELECT count(*) FROM predictions WHERE predictions.patient_id = patients.patient_id)
        AS total_predictions,
    count(*) OVER () AS total
FROM patients
WHERE regexp_matches(patient_name, 'đrạm', 'i')
QUALIFY row_no <= 50
"""

STORE_TOTALS = """
SELECT (SELECT count(*) FROM predictions) AS prediction_count, count(*) AS record_count,
    count(DISTINCT patient_id) AS patient_count
FROM patients
"""

PATIENT_PROFILES = f"""
WITH {CASES}, {FIRST_RECORDS}
SELECT patient_id,
    count(prediction_id) OVER (PARTITION BY patient_id ORDER BY prediction_id DESC) AS history_no,
    first_records.patient_name, phone,
    count(prediction_id) OVER (PARTITION BY patient_id) AS total_predictions, prediction_id,
    CASE WHEN prediction_id IS NOT NULL THEN coalesce(nullif(findings[1].disease, ''), 'N/A') END AS disease,
    level AS severity_level
FROM first_records LEFT JOIN cases USING (patient_id)
"""

PATIENT_PROFILE_PAGE = """
WITH history AS (
    SELECT row_number() OVER (ORDER BY prediction_id DESC)::INT AS row_no, prediction_id, patient_id,
        image_index, predicted_label
    FROM predictions WHERE patient_id = 'P00000000000'
)
SELECT *, (SELECT count(*) FROM history) AS total_predictions,
    (SELECT coalesce(list(history ORDER BY row_no), []) FROM history WHERE row_no <= 200) AS predictions
FROM patients
WHERE patient_id = 'P00000000000'
ORDER BY record_id LIMIT 1
"""

UNREGISTERED_PATIENTS = """
SELECT patient_id, count(*) AS total_predictions, count(*) FILTER (examined IS NOT TRUE) AS open_cases,
    max(prediction_id) AS latest_prediction_id,
    arg_max(patient_name, prediction_id) FILTER (patient_name <> '') AS patient_name
FROM predictions
WHERE patient_id <> '' AND patient_id NOT IN (SELECT patient_id FROM patients)
GROUP BY patient_id
"""

DEMOGRAPHIC_MISMATCHES = f"""
WITH {FIRST_RECORDS},
compared AS (
    SELECT prediction_id, patient_id, record_id,
        coalesce(lower(nullif(p.patient_name, '')) <> lower(nullif(r.patient_name, '')), false)
            AS name_differs,
        coalesce(p.patient_sex || '/' || r.patient_sex IN ('M/F', 'F/M'), false) AS sex_differs,
        coalesce(isfinite(p.patient_age) AND abs(p.patient_age - r.patient_age) > 1, false) AS age_differs
    FROM predictions AS p JOIN first_records AS r USING (patient_id)
)
SELECT * FROM compared WHERE name_differs OR sex_differs OR age_differs
"""

PATIENT_REGISTER = """
WITH checked AS (
    SELECT DISTINCT request_id, requested_at, patient_id,
        CASE WHEN patient_id IS NULL OR patient_name IS NULL THEN 'missing_field'
            WHEN patient_age NOT BETWEEN 0 AND 150 THEN 'bad_age'
            WHEN patient_sex NOT IN ('M', 'F', '') THEN 'bad_sex'
            WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'exists' END AS refusal
    FROM patient_requests WHERE request_kind = 'create'
)
SELECT request_id, patient_id,
    coalesce(
        refusal,
        CASE row_number() OVER (PARTITION BY patient_id, refusal ORDER BY requested_at, request_id)
            WHEN 1 THEN 'created' ELSE 'exists' END
    ) AS outcome
FROM checked
"""

PATIENT_DELETE = """
WITH deletes AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM patient_requests WHERE request_kind = 'delete')
),
records AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY record_id) AS turn FROM patients)
SELECT request_id, patient_id, record_id, (record_id IS NOT NULL)::INT AS deleted_count,
    (SELECT count(*) FROM predictions WHERE predictions.patient_id = deletes.patient_id) AS predictions_kept
FROM deletes LEFT JOIN records USING (patient_id, turn)
"""
