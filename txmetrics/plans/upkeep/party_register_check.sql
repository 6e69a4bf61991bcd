-- The logged users and banks that the register does not bear out.
WITH checked AS (
    SELECT user_id, if(direction = 'sent', send_entity, receive_entity) AS logged_bank,
        bank AS registered_bank, amount, event_time,
        CASE WHEN user_id IS NULL THEN 'missing_id'
            WHEN account_id IS NULL THEN 'unknown_account'
            WHEN logged_bank IS NULL THEN 'missing_bank'
            WHEN logged_bank <> bank THEN 'wrong_bank' END AS problem
    FROM activity_log LEFT JOIN accounts ON user_id = account_id
)
SELECT user_id, logged_bank, registered_bank, problem, count(*) AS leg_count,
    sum(amount) AS total_amount, max(event_time) AS last_event_time
FROM checked
WHERE problem IS NOT NULL
GROUP BY user_id, logged_bank, registered_bank, problem
