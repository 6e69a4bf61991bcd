-- Flagged payments with no earlier one between the same two accounts.
WITH payments AS (
    SELECT * FROM $scored_log
    WHERE direction = 'sent' AND user_id IS NOT NULL AND counterparty IS NOT NULL
), firsts AS (
    SELECT * FROM payments
    QUALIFY event_time = min(event_time) OVER (PARTITION BY user_id, counterparty)
)
SELECT user_id, counterparty, amount, event_time, tx_id, score,
    (SELECT count(DISTINCT earlier.counterparty) FROM payments earlier
        WHERE earlier.user_id = firsts.user_id AND earlier.event_time < firsts.event_time)
    AS known_counterparties
FROM firsts
WHERE score >= 2
