"""DuckDB queries for the scoring plans that do not require image data."""

_RULES = """
rules AS (
    SELECT *, count(*) OVER (PARTITION BY disease) AS line_count FROM severity_rules
    QUALIFY row_number() OVER (PARTITION BY disease ORDER BY line_no DESC) = 1
)"""

_SCORES = f"""{_RULES},
classes AS (SELECT class_no, disease, row_number() OVER (ORDER BY class_no) AS place FROM model_classes),
logits AS (
    SELECT output_id, confirmed, generate_subscripts(logits, 1) AS place, unnest(logits)::DOUBLE AS logit
    FROM model_outputs
),
scores AS (
    SELECT output_id, confirmed, class_no, disease, logit, 1 / (1 + exp(-logit)) AS probability,
        coalesce(severity_level, 0) AS severity_level,
        CASE WHEN line_no IS NULL THEN 'Không xác định' ELSE severity_name END AS severity_name
    FROM logits JOIN classes USING (place) LEFT JOIN rules USING (disease)
    WHERE disease <> '' AND NOT isnan(logit)
)"""

SEVERITY_LOOKUP = f"""
WITH {_RULES},
diseases AS (SELECT disease FROM severity_rules UNION SELECT disease FROM model_classes)
SELECT disease, coalesce(severity_level, 0) AS severity_level,
    CASE WHEN line_no IS NULL THEN 'Không xác định' ELSE severity_name END AS severity_name,
    CASE WHEN line_no IS NULL THEN '' ELSE description END AS description,
    coalesce(line_count, 0) AS line_count, disease IN (SELECT disease FROM model_classes) AS in_model
FROM diseases LEFT JOIN rules USING (disease)
WHERE disease <> ''
"""

FINDINGS_FROM_OUTPUTS = f"""
WITH {_SCORES},
found AS (SELECT * FROM scores WHERE probability >= 0.65)
SELECT output_id,
    row_number() OVER (PARTITION BY output_id ORDER BY severity_level DESC, probability DESC, class_no)::INT
        AS finding_no,
    disease, probability, severity_level, severity_name
FROM found
UNION ALL
SELECT output_id, 1, 'Error', 0, -1, 'Lỗi' FROM model_outputs WHERE logits IS NULL
UNION ALL
SELECT output_id, 1, 'No Finding', 1, 0, 'Bình thường'
FROM model_outputs ANTI JOIN found USING (output_id) WHERE logits IS NOT NULL
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORES},
trials AS (SELECT output_id, logits IS NULL AS failed, unnest([50, 65, 70]) AS threshold_pct FROM model_outputs),
triaged AS (
    SELECT threshold_pct, count(disease) AS found,
        CASE WHEN failed THEN -1 ELSE coalesce(max(severity_level), 0) END AS severity_level
    FROM trials LEFT JOIN scores ON scores.output_id = trials.output_id AND probability >= threshold_pct / 100
    GROUP BY threshold_pct, trials.output_id, failed
),
cells AS (
    SELECT threshold_pct, unnest([-1, 0, 1, 2, 3, 4]) AS severity_level
    FROM (VALUES (50), (65), (70)) AS thresholds(threshold_pct)
)
SELECT threshold_pct, severity_level, count(found) AS output_count,
    coalesce(sum(found), 0)::BIGINT AS finding_count
FROM cells LEFT JOIN triaged USING (threshold_pct, severity_level)
GROUP BY ALL
"""

READER_AGREEMENT = f"""
WITH {_SCORES},
judged AS (
    SELECT class_no, logit, list_contains(confirmed, disease) AS positive, probability >= 0.65 AS flagged
    FROM scores WHERE confirmed IS NOT NULL
),
areas AS (
    SELECT class_no,
        avg(CASE WHEN p.logit > n.logit THEN 1 WHEN p.logit = n.logit THEN 0.5 ELSE 0 END::DOUBLE) AS auc
    FROM judged AS p JOIN judged AS n USING (class_no)
    WHERE p.positive AND NOT n.positive
    GROUP BY class_no
)
SELECT class_no, disease,
    count(*) FILTER (positive AND flagged) AS true_pos,
    count(*) FILTER (NOT positive AND flagged) AS false_pos,
    count(*) FILTER (positive AND NOT flagged) AS false_neg,
    count(*) FILTER (NOT positive AND NOT flagged) AS true_neg, auc
FROM classes LEFT JOIN judged USING (class_no) LEFT JOIN areas USING (class_no)
WHERE disease <> ''
GROUP BY class_no, disease, auc
"""
