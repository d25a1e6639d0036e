"""DuckDB queries equivalent to the worklist plans."""

from scanward.plans.common_sql import CASES, FIRST_RECORDS

_REVIEW_PERIOD_FILTER = """created >= epoch(TIMESTAMPTZ '2024-01-08 00:00:00+07')
    AND created < epoch(TIMESTAMPTZ '2024-01-14 23:59:59+07')"""

PRIORITY_WORKLIST = f"""
WITH {CASES}
SELECT row_number() OVER (ORDER BY done, priority_score DESC, prediction_id)::INT AS row_no,
    prediction_id, coalesce(nullif(patient_name, ''), patient_id) AS display_name,
    shown_disease AS disease, level AS severity_level, hours_waiting, priority_score, done AS examined
FROM cases
QUALIFY row_no <= 100
"""

PRIORITY_WORKLIST_BY_DATES = f"""
WITH {CASES}
SELECT row_number() OVER (ORDER BY done, priority_score, prediction_id)::INT AS row_no,
    prediction_id, to_timestamp(created) AS created_at, level AS severity_level, priority_score,
    done AS examined
FROM cases
WHERE {_REVIEW_PERIOD_FILTER}
QUALIFY row_no <= 100
"""

PRIORITY_SUMMARY = f"""
WITH {CASES},
taken AS (SELECT level FROM cases WHERE {_REVIEW_PERIOD_FILTER}),
counted AS (
    SELECT *,
        (SELECT count(*) FROM taken WHERE level = severity_level) AS case_count,
        (SELECT count(*) FROM taken) AS total
    FROM (VALUES (0, 'Bình thường'), (1, 'Nhẹ'), (2, 'Trung bình'), (3, 'Nặng'), (4, 'Rất nặng'))
        AS levels(severity_level, severity_name)
)
SELECT *, coalesce(floor(1000 * case_count / nullif(total, 0) + 0.5) / 10, 0) AS share_pct FROM counted
"""

SEVERITY_LEVEL_PAGES = f"""
WITH {CASES}
SELECT level AS severity_level,
    row_number() OVER (PARTITION BY level ORDER BY done, priority_score DESC, prediction_id DESC)::INT
        AS row_no,
    prediction_id, top_disease AS disease, priority_score, done AS examined,
    count(*) OVER (PARTITION BY level) AS total
FROM cases
WHERE findings[1].severity_level BETWEEN 0 AND 4
QUALIFY row_no <= 50
"""

WORKLIST_FULL_RANKING = f"""
WITH {CASES}
SELECT prediction_id, row_number() OVER (ORDER BY done, priority_score DESC, prediction_id) AS row_no,
    level AS severity_level, hours_waiting, priority_score
FROM cases
"""

PATIENT_WORKLIST = f"""
WITH {CASES}, {FIRST_RECORDS}
SELECT patient_id, count(*) OVER (PARTITION BY patient_id) AS open_cases, prediction_id,
    level AS severity_level, priority_score, first_records.patient_name, phone
FROM cases LEFT JOIN first_records USING (patient_id)
WHERE NOT done AND patient_id <> ''
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY priority_score DESC, prediction_id) = 1
"""

WORKLIST_SNAPSHOTS = f"""
WITH {CASES},
midnights AS (
    SELECT DATE '2024-01-02' + n::INT AS snapshot_day, epoch(snapshot_day)::BIGINT - 7 * 3600 AS instant
    FROM range(30) AS days(n)
),
waiting AS (
    SELECT snapshot_day, prediction_id, level,
        (level * 1000 + floor((instant - created + 36) / 72)) / 100 AS score
    FROM midnights JOIN cases
        ON created <= instant AND (NOT done OR epoch_us(examined_at) > instant * 1000000)
)
SELECT snapshot_day,
    row_number() OVER (PARTITION BY snapshot_day ORDER BY score DESC, prediction_id)::INT AS row_no,
    prediction_id, level AS severity_level, score AS priority_score
FROM waiting
QUALIFY row_no <= 100
"""

OVERTAKEN_SEVERE_CASES = f"""
WITH {CASES},
waiting AS (SELECT prediction_id, level, priority_score FROM cases WHERE NOT done)
SELECT severe.prediction_id, severe.level AS severity_level, severe.priority_score, count(*) AS milder_ahead
FROM waiting AS severe JOIN waiting AS milder
    ON milder.level < severe.level AND milder.priority_score > severe.priority_score
WHERE severe.level >= 3
GROUP BY ALL
"""
