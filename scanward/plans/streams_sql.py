"""DuckDB queries for the expected output of each streaming job after all input is processed."""

from scanward.plans.common_sql import (
    AS_OF_SECOND,
    CASES,
    FINDINGS,
    FIRST_RECORDS,
    LATEST_MARKS,
    MESSAGES,
)
from scanward.plans.statistics_sql import OVERALL_STATISTICS

STREAM_DASHBOARD_STATS = OVERALL_STATISTICS

STREAM_LIVE_WORKLIST = f"""
WITH {CASES}, {LATEST_MARKS},
marked AS (
    SELECT prediction_id, level AS severity_level, priority_score,
        coalesce(latest_marks.examined, done) AS examined
    FROM cases LEFT JOIN latest_marks USING (prediction_id)
)
SELECT row_number() OVER (ORDER BY examined, priority_score DESC, prediction_id)::INT AS row_no, *
FROM marked
QUALIFY row_no <= 100
"""

STREAM_EXAMINED_STATE = f"""
WITH {LATEST_MARKS}
SELECT prediction_id, examined, CASE WHEN examined THEN marked_at END AS examined_at,
    mark_id AS last_mark_id, mark_count
FROM latest_marks
"""

STREAM_HIGH_RISK_ALERTS = f"""
WITH {FINDINGS}, {FIRST_RECORDS}
SELECT prediction_id, patient_id, coalesce(disease, 'Unknown') AS disease, severity_level,
    record_id IS NOT NULL AS registered, first_records.patient_name, phone
FROM cases JOIN findings USING (prediction_id) LEFT JOIN first_records USING (patient_id)
WHERE NOT done AND severity_level >= 3
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY severity_level DESC, finding_no) = 1
"""

STREAM_OVERDUE_CASES = f"""
WITH {CASES},
severe AS (
    SELECT prediction_id, level AS severity_level, to_timestamp(created + 86400) AS due_at,
        (
            SELECT min(marked_at) FROM examined_marks AS m
            WHERE m.prediction_id = cases.prediction_id AND m.examined
                AND marked_at BETWEEN to_timestamp(created) AND to_timestamp(created + 86400)
        ) AS first_marked_at
    FROM cases WHERE created IS NOT NULL AND level >= 3 AND NOT done
)
SELECT *,
    CASE WHEN first_marked_at IS NOT NULL THEN 'in_time'
        WHEN due_at < to_timestamp({AS_OF_SECOND}) THEN 'overdue' ELSE 'pending' END AS status
FROM severe
"""

STREAM_HOURLY_INTAKE = f"""
WITH {MESSAGES}
SELECT to_timestamp(floor(epoch_us(published_at) / 3.6e9) * 3600) AS hour_start, count(*) AS message_count,
    count(*) FILTER (malformed) AS malformed_count, count(DISTINCT nullif(image_index, '')) AS image_count,
    count(DISTINCT nullif(patient_id, '')) AS patient_count
FROM messages
GROUP BY hour_start
"""

STREAM_ANNOUNCE_ONCE = f"""
WITH {MESSAGES}
SELECT image_index, msg_offset, published_at, payload
FROM messages
WHERE image_index <> ''
QUALIFY row_number() OVER (PARTITION BY image_index ORDER BY msg_offset) = 1
"""

STREAM_PATIENT_VISITS = f"""
WITH {MESSAGES},
gaps AS (
    SELECT *, epoch_us(published_at) - lag(epoch_us(published_at)) OVER own AS gap
    FROM messages WHERE patient_id <> ''
    WINDOW own AS (PARTITION BY patient_id ORDER BY published_at)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY patient_id ORDER BY published_at) AS visit_no
    FROM gaps
)
SELECT patient_id, min(published_at) AS first_at, max(published_at) AS last_at, count(*) AS message_count
FROM numbered
GROUP BY patient_id, visit_no
"""

STREAM_SCORING_LATENCY = f"""
WITH {CASES}, {MESSAGES},
asked AS (SELECT *, epoch_us(published_at) // 1000000 AS began FROM messages WHERE image_index <> '')
SELECT msg_offset, asked.image_index, min(prediction_id) AS prediction_id,
    arg_min(created - began, prediction_id) AS latency_seconds
FROM asked LEFT JOIN cases ON cases.image_index = asked.image_index AND created BETWEEN began AND began + 3600
GROUP BY msg_offset, asked.image_index
"""
