"""DuckDB reference queries for the examination plans."""

from scanward.plans.common_sql import CASES, LATEST_MARKS

APPLY_EXAMINED_MARKS = f"""
WITH {LATEST_MARKS}
SELECT prediction_id, coalesce(m.examined, p.examined, false) AS examined,
    CASE WHEN m.examined IS NULL THEN p.examined_at WHEN m.examined THEN m.marked_at END AS examined_at,
    coalesce(mark_count, 0) AS mark_count
FROM predictions AS p LEFT JOIN latest_marks AS m USING (prediction_id)
"""

MARK_OUTCOMES = """
WITH judged AS (
    SELECT m.*,
        CASE WHEN NOT regexp_full_match(m.prediction_id, '[0-9a-fA-F]{24}') THEN 'invalid_id'
            WHEN p.prediction_id IS NULL THEN 'not_found' END AS refusal,
        coalesce(lag(m.examined) OVER (PARTITION BY m.prediction_id ORDER BY marked_at, mark_id), p.examined)
            AS flag
    FROM (SELECT DISTINCT * FROM examined_marks) AS m
    LEFT JOIN predictions AS p ON p.prediction_id = m.prediction_id
)
SELECT mark_id, prediction_id, CASE WHEN refusal IS NULL THEN flag END AS previous_examined,
    coalesce(refusal, CASE WHEN NOT examined AND NOT flag THEN 'unchanged' ELSE 'updated' END) AS outcome
FROM judged
"""

BACKLOG_AGING = f"""
WITH {CASES}, {LATEST_MARKS}
SELECT level AS severity_level, floor(waited / 86400)::INT AS days_waiting, count(*) AS open_cases,
    min(prediction_id) AS oldest_prediction_id
FROM cases LEFT JOIN latest_marks USING (prediction_id)
WHERE created IS NOT NULL AND NOT coalesce(latest_marks.examined, done)
GROUP BY ALL
"""

BACKLOG_BY_HOUR = f"""
WITH {CASES},
stays AS (
    SELECT level, created,
        CASE WHEN done THEN greatest(created, floor(epoch(examined_at))) ELSE 'infinity'::DOUBLE END AS gone
    FROM cases
),
hours AS (SELECT epoch(TIMESTAMP '2024-01-01') + 3600 * n AS opens, opens + 3600 AS closes FROM range(720) AS t(n))
SELECT to_timestamp(opens) AS hour_start,
    count(*) FILTER (created >= opens) AS arrived,
    count(*) FILTER (gone >= opens AND gone < closes) AS departed,
    count(*) FILTER (gone >= closes) AS waiting,
    count(*) FILTER (gone >= closes AND level >= 3) AS severe_waiting
FROM hours LEFT JOIN stays ON created < closes
GROUP BY opens
"""

TIME_TO_EXAMINATION = f"""
WITH {CASES},
waits AS (SELECT level, (epoch_us(examined_at) - created * 1000000) / 3.6e9 AS hours FROM cases WHERE done)
SELECT level AS severity_level, count(*) AS case_count, avg(hours) AS mean_hours,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
    max(hours) AS max_hours
FROM waits
WHERE hours >= 0
GROUP BY level
"""

# Ground truth for evaluating predicted wait times; `hours` is 0 for a case that was not examined.
ACTUAL_WAITS = f"""
WITH {CASES}
SELECT prediction_id, created, CASE WHEN done THEN epoch(examined_at) END AS ended,
    coalesce((ended - created) / 3600, 0) AS hours
FROM cases
WHERE created IS NOT NULL
"""
