-- Every leg's score and severity.
SELECT user_id, direction, counterparty, amount, event_time, tx_id,
    lifetime_avg_amount, score, severity
FROM $scored_log
