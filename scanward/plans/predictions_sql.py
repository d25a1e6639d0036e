"""DuckDB queries for the prediction lookups."""

from scanward.plans.common_sql import CASES, FINDINGS, FINITE_AGE

RECENT_PREDICTIONS = f"""
SELECT row_number() OVER (ORDER BY prediction_id DESC)::INT AS row_no, prediction_id, image_index,
    patient_id, patient_name, {FINITE_AGE}, predicted_label, count(*) OVER () AS total
FROM predictions
QUALIFY row_no BETWEEN 11 AND 20
"""

HIGH_RISK_CASES = r"""
SELECT row_number() OVER (ORDER BY prediction_id DESC)::INT AS row_no, prediction_id, image_index,
    patient_id, predicted_label, count(*) OVER () AS total
FROM (
    SELECT * FROM predictions
    WHERE regexp_matches(predicted_label, '"severity_level":\s*[3-9]')
    ORDER BY prediction_id DESC LIMIT 20
)
"""

PATIENT_PREDICTIONS = f"""
SELECT prediction_id, row_number() OVER (ORDER BY prediction_id DESC) AS row_no, image_index, follow_up,
    {FINITE_AGE}, predicted_label, count(*) OVER () AS total
FROM predictions
WHERE patient_id = 'P00000000000'
"""

FIRST_PREDICTION_PER_IMAGE = f"""
SELECT image_index, prediction_id, patient_id, {FINITE_AGE}, hdfs_path, predicted_label
FROM predictions
WHERE image_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY prediction_id) = 1
"""

SEARCH_BY_NAME = """
WITH flagged AS (
    SELECT prediction_id, patient_id, patient_name,
        coalesce(regexp_matches(patient_name, 'zưởn b|flệ', 'i'), false) AS by_own_name,
        EXISTS (
            SELECT 1 FROM patients
            WHERE patients.patient_id = predictions.patient_id
                AND regexp_matches(patients.patient_name, 'zưởn b|flệ', 'i')
        ) AS by_registry
    FROM predictions
)
SELECT prediction_id, row_number() OVER (ORDER BY prediction_id DESC) AS row_no, patient_id, patient_name,
    by_own_name, by_registry
FROM flagged
WHERE by_own_name OR by_registry
"""

LABEL_TOP_FINDING = f"""
WITH {CASES}
SELECT prediction_id, label_state, shown_disease AS disease, level AS severity_level,
    coalesce(findings[1].probability, 0) AS probability
FROM cases
"""

CASE_FINDINGS = f"""
WITH {FINDINGS},
written AS (SELECT *, coalesce(probability, 0)::VARCHAR::DECIMAL(30, 24) AS number FROM findings)
SELECT prediction_id, finding_no, coalesce(nullif(patient_name, ''), patient_id) AS display_name,
    disease, severity_level, description,
    round(CASE WHEN number <= 1 THEN number * 100 ELSE number END, 1)::DOUBLE AS probability_pct,
    CASE WHEN probability_pct >= 70 THEN 'high' WHEN probability_pct >= 40 THEN 'mid' ELSE 'low' END AS band
FROM written JOIN predictions USING (prediction_id)
"""

FOLLOW_UP_PROGRESSION = f"""
WITH {CASES},
taken AS (
    SELECT *,
        list_sort(list_distinct([f.disease FOR f IN findings IF f.disease NOT IN ('', 'No Finding')])) AS present
    FROM cases WHERE has_findings AND level <> -1 AND patient_id <> ''
),
steps AS (
    SELECT *, lag(prediction_id) OVER visits AS previous_id, level - lag(level) OVER visits AS level_change,
        lag(present) OVER visits AS earlier
    FROM taken WINDOW visits AS (PARTITION BY patient_id ORDER BY prediction_id)
)
SELECT prediction_id, patient_id, previous_id, level_change,
    [d FOR d IN present IF NOT list_contains(earlier, d)] AS new_diseases,
    [d FOR d IN earlier IF NOT list_contains(present, d)] AS resolved_diseases
FROM steps
WHERE previous_id IS NOT NULL
"""
