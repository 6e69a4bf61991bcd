-- What a user sent in the first 24 hours after a pause of more than 30 days.
WITH awakenings AS (
    SELECT user_id, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS last_active,
        event_time AS woke_at
    FROM activity_log
    QUALIFY woke_at > last_active + to_hours(30 * 24)
)
SELECT user_id, last_active, woke_at, count(*) AS sent_count, sum(amount) AS sent_amount
FROM awakenings JOIN activity_log USING (user_id)
WHERE direction = 'sent' AND event_time >= woke_at AND event_time < woke_at + INTERVAL 24 HOUR
GROUP BY user_id, last_active, woke_at
