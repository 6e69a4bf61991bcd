-- The log rows of at least twice the mean of their key's rows ingested up to then.
WITH running AS (
    SELECT user_id, direction, amount, tx_id, ingested_at,
        count(*) OVER so_far AS running_count, avg(amount) OVER so_far AS running_avg
    FROM activity_log
    WINDOW so_far AS (PARTITION BY user_id, direction ORDER BY ingested_at)
)
SELECT *, amount / running_avg AS score, if(score >= 5, 'high', 'medium') AS severity
FROM running
WHERE score >= 2
