-- The topic's legs of at least twice their newest stored average.
SELECT msg_partition, msg_offset, l.user_id, l.direction, counterparty, amount, event_time, tx_id,
    lifetime_avg_amount,
    amount / if(lifetime_avg_amount = 0, 1, lifetime_avg_amount) AS score,
    if(score >= 5, 'high', 'medium') AS severity
FROM $transaction_legs l
JOIN $latest_lifetime_snapshot s
    ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
WHERE score >= 2
