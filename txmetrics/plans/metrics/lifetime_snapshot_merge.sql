-- The newest stored rows plus the legs ingested after them.
WITH stored AS $latest_lifetime_snapshot, added AS (
    SELECT l.user_id, l.direction, count(*) AS legs, sum(amount) AS amount,
        max(ingested_at) AS newest
    FROM activity_log l
    LEFT JOIN stored s ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
    WHERE processed_at IS NULL OR ingested_at > processed_at
    GROUP BY l.user_id, l.direction
), merged AS (
    SELECT coalesce(s.user_id, a.user_id) AS user_id,
        coalesce(s.direction, a.direction) AS direction,
        lifetime_avg_amount,
        coalesce(lifetime_tx_count, 0) + coalesce(legs, 0) AS lifetime_tx_count,
        coalesce(lifetime_total_amount, 0) + coalesce(amount, 0) AS lifetime_total_amount,
        coalesce(newest, processed_at) AS processed_at,
        CASE WHEN legs IS NULL THEN 'unchanged'
            WHEN s.direction IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
    FROM stored s
    FULL JOIN added a ON s.user_id IS NOT DISTINCT FROM a.user_id AND s.direction = a.direction
)
SELECT * REPLACE (
    if(merge_action = 'unchanged', lifetime_avg_amount, lifetime_total_amount / lifetime_tx_count)
    AS lifetime_avg_amount)
FROM merged
