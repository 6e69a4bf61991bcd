-- Every log row with its score against the newest stored average.
SELECT l.*, lifetime_avg_amount,
    amount / if(lifetime_avg_amount = 0, 1, lifetime_avg_amount) AS score,
    CASE WHEN score >= 5 THEN 'high' WHEN score >= 2 THEN 'medium' ELSE 'normal' END AS severity
FROM activity_log l
LEFT JOIN $latest_lifetime_snapshot s
    ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
