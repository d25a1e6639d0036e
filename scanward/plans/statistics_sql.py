"""DuckDB queries for the statistics plans."""

from scanward.plans.common_sql import AS_OF_SECOND, CASES, FINDINGS

OVERALL_STATISTICS = f"""
WITH {CASES}
SELECT 'total' AS metric, 'all' AS item, count(*) AS case_count FROM cases
UNION ALL
SELECT 'recent', 'all', count(*) FROM cases WHERE created >= {AS_OF_SECOND} - 86400
UNION ALL
SELECT 'severity', n::VARCHAR, (SELECT count(*) FROM cases WHERE has_findings AND level = n)
FROM range(5) AS levels(n)
UNION ALL
SELECT 'disease', top_disease, count(*) FROM cases WHERE top_disease <> '' GROUP BY top_disease
"""

RISK_STATISTICS = f"""
WITH {CASES},
arrays AS (SELECT * FROM cases WHERE label_state = 'array')
SELECT 'total' AS metric, 'all' AS item, count(*) AS case_count, NULL::DOUBLE AS share_pct FROM cases
UNION ALL
SELECT 'recent', 'all', least(count(*), 100), NULL FROM cases
UNION ALL
SELECT 'severity', level::VARCHAR, count(*), NULL FROM arrays GROUP BY level
UNION ALL
SELECT 'disease', top_disease, count(*), NULL FROM arrays GROUP BY top_disease
UNION ALL
SELECT 'high_risk', 'all', count(*),
    coalesce(floor(1000 * count(*) / nullif((SELECT count(*) FROM cases), 0) + 0.5) / 10, 0)
FROM arrays WHERE level >= 3
"""

DASHBOARD_PANELS = f"""
WITH {CASES},
graded AS (SELECT level FROM cases WHERE has_findings AND level BETWEEN 0 AND 4),
diseases AS (SELECT top_disease, count(*) AS amount FROM cases WHERE top_disease <> '' GROUP BY ALL),
pie AS (
    SELECT *, (SELECT count(*) FROM graded WHERE level = slot - 1) AS amount
    FROM (VALUES (1, 'Bình thường'), (2, 'Nhẹ'), (3, 'Trung bình'), (4, 'Nghiêm trọng'),
        (5, 'Rất nghiêm trọng')) AS slices(slot, caption)
)
SELECT 'card' AS panel, 1 AS slot, 'total' AS caption, count(*) AS amount, NULL::INT AS share_pct FROM cases
UNION ALL SELECT 'card', 2, 'normal', count(*), NULL FROM graded WHERE level = 0
UNION ALL SELECT 'card', 3, 'severe', count(*), NULL FROM graded WHERE level >= 3
UNION ALL SELECT 'card', 4, 'diseases', count(*), NULL FROM diseases
UNION ALL
SELECT 'pie', slot, caption, amount,
    coalesce(floor(100 * amount / nullif(sum(amount) OVER (), 0) + 0.5), 0)::INT
FROM pie
UNION ALL
SELECT 'top', row_number() OVER (ORDER BY amount DESC, top_disease)::INT AS slot, top_disease, amount, NULL
FROM diseases QUALIFY slot <= 10
"""

DAILY_SEVERITY_CENSUS = f"""
WITH {CASES},
timed AS (SELECT * FROM cases WHERE created IS NOT NULL),
cells AS (SELECT local_day, level FROM timed UNION SELECT local_day, unnest([0, 1, 2, 3, 4]) FROM timed),
counted AS (
    SELECT local_day, level AS severity_level, count(prediction_id) AS case_count,
        count(*) FILTER (done) AS examined_count, count(DISTINCT nullif(patient_id, '')) AS patient_count
    FROM cells LEFT JOIN timed USING (local_day, level)
    GROUP BY ALL
)
SELECT *, floor(1000 * case_count / sum(case_count) OVER (PARTITION BY local_day) + 0.5) / 10 AS share_pct
FROM counted
"""

FINDING_COOCCURRENCE = f"""
WITH {FINDINGS},
named AS (SELECT DISTINCT prediction_id, disease FROM findings WHERE disease NOT IN ('', 'No Finding', 'Error')),
counted AS (SELECT *, count(*) OVER (PARTITION BY disease) AS cases FROM named),
scored AS (SELECT prediction_id FROM findings EXCEPT SELECT prediction_id FROM findings WHERE disease = 'Error')
SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS pair_count,
    a.cases AS count_a, b.cases AS count_b,
    count(*) * (SELECT count(*) FROM scored) / (a.cases * b.cases) AS lift
FROM counted AS a JOIN counted AS b ON a.prediction_id = b.prediction_id AND a.disease < b.disease
GROUP BY a.disease, b.disease, a.cases, b.cases
"""

DISEASE_BY_AGE_SEX = f"""
WITH {FINDINGS},
placed AS (
    SELECT prediction_id,
        CASE WHEN patient_age BETWEEN 0 AND 150 THEN floor(patient_age / 10) * 10 ELSE -1 END::INT
            AS age_decade,
        CASE WHEN patient_sex IN ('M', 'F') THEN patient_sex ELSE 'unknown' END AS sex
    FROM cases WHERE has_findings
),
sized AS (SELECT *, count(*) OVER (PARTITION BY age_decade, sex) AS group_size FROM placed)
SELECT age_decade, sex, disease, count(DISTINCT prediction_id) AS case_count, group_size,
    count(DISTINCT prediction_id) / group_size AS prevalence
FROM sized JOIN findings USING (prediction_id)
WHERE disease <> ''
GROUP BY age_decade, sex, disease, group_size
"""

# Exact reference values used to validate the approximate results.

EXACT_PATIENTS_PER_DISEASE = f"""
WITH {FINDINGS}
SELECT disease, coalesce(local_day::VARCHAR, 'all') AS period, count(DISTINCT patient_id) AS patient_estimate
FROM cases JOIN findings USING (prediction_id)
WHERE created IS NOT NULL AND patient_id <> '' AND disease <> ''
GROUP BY disease, ROLLUP (local_day)
"""

SORTED_OPEN_WAITS = f"""
WITH {CASES}
SELECT level, list(waited / 3600 ORDER BY waited) AS waits
FROM cases
WHERE created IS NOT NULL AND NOT done
GROUP BY level
"""
