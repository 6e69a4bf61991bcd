-- Each user's flagged legs, cut wherever more than three hours lie between two.
WITH alerts AS (
    SELECT *,
        coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 3 HOUR, true) AS opens
    FROM $scored_log
    WHERE score >= 2 AND user_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS case_no
    FROM alerts
)
SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end,
    count(*) AS alert_count, count(*) FILTER (score >= 5) AS high_count,
    sum(amount) AS total_amount, max(score) AS max_score
FROM numbered
GROUP BY user_id, case_no
