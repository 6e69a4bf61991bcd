-- The 20 users most recently seen.
SELECT row_number() OVER (ORDER BY max(ingested_at) DESC, user_id NULLS FIRST) AS line_no,
    user_id, max(ingested_at) AS last_seen
FROM activity_log
GROUP BY user_id
QUALIFY line_no <= 20
