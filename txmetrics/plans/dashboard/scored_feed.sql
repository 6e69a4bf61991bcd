-- The newest 40 legs of the last active users, with their newest snapshot row and score.
SELECT row_number() OVER (ORDER BY place) AS line_no,
    l.* EXCLUDE (place), s.* EXCLUDE (user_id, direction),
    amount / if(lifetime_avg_amount = 0, 1, lifetime_avg_amount) AS score,
    CASE WHEN score >= 5 THEN 'high' WHEN score >= 2 THEN 'medium' ELSE 'normal' END AS severity
FROM $log_by_recency l
SEMI JOIN $last_active_users u ON l.user_id IS NOT DISTINCT FROM u.user_id
LEFT JOIN $latest_lifetime_snapshot s
    ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
ORDER BY place
LIMIT 40
