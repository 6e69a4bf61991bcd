-- Every log row against the last snapshot row taken by the time it was ingested.
SELECT l.user_id, l.direction, amount, tx_id, ingested_at, processed_at, lifetime_avg_amount,
    amount / if(lifetime_avg_amount = 0, 1, lifetime_avg_amount) AS score,
    CASE WHEN score >= 5 THEN 'high' WHEN score >= 2 THEN 'medium' ELSE 'normal' END AS severity
FROM (SELECT *, row_number() OVER () AS leg FROM activity_log) l
LEFT JOIN lifetime_snapshots s
    ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
    AND processed_at <= ingested_at
QUALIFY row_number() OVER (
    PARTITION BY leg ORDER BY processed_at DESC, lifetime_avg_amount DESC) = 1
