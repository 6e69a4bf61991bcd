-- The label and leading figure of every line of every panel.
SELECT 'activity_kpis' AS panel, unnest(range(1, 5)) AS line_no,
    unnest(['tx_count', 'active_users', 'total_amount', 'max_amount']) AS label,
    unnest([tx_count, active_users, total_amount, max_amount]) AS figure
FROM $activity_kpis
WHERE tx_count > 0
UNION ALL
SELECT 'activity_timeline', row_number() OVER (ORDER BY bucket_start),
    strftime(timezone('UTC', bucket_start), '%Y-%m-%dT%H:%M:%SZ'), volume
FROM $activity_timeline
UNION ALL
SELECT 'volume_by_direction', line_no, direction, volume FROM $volume_by_direction
UNION ALL
SELECT 'top_users_by_volume', line_no, user_id, volume FROM $top_users_by_volume
UNION ALL
SELECT 'activity_feed', line_no, tx_id, amount FROM $activity_feed
UNION ALL
SELECT 'last_active_users', line_no, user_id, NULL FROM $last_active_users
UNION ALL
SELECT 'scored_feed', line_no, user_id, score FROM $scored_feed
UNION ALL
SELECT 'window_feed/' || window_name, line_no, user_id, total_amount FROM $window_feed
