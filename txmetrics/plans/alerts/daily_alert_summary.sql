-- Scores summed up per day, user's bank and direction.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    if(direction = 'sent', send_entity, receive_entity) AS bank, direction,
    count(*) AS leg_count,
    count(*) FILTER (score IS NULL) AS unscored_count,
    count(*) FILTER (score >= 2 AND score < 5) AS medium_count,
    count(*) FILTER (score >= 5) AS high_count,
    coalesce(sum(amount) FILTER (score >= 2), 0) AS flagged_amount,
    count(DISTINCT user_id) FILTER (score >= 2) AS flagged_users
FROM $scored_log
GROUP BY event_date, bank, direction
