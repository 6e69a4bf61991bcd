-- Legs without a stored average that are at least twice the mean of their bank and direction.
WITH with_peers AS (
    SELECT *, if(direction = 'sent', send_entity, receive_entity) AS bank,
        avg(amount) OVER (PARTITION BY bank, direction) AS peer_avg_amount
    FROM $scored_log
)
SELECT user_id, direction, counterparty, amount, event_time, tx_id, bank, peer_avg_amount,
    amount / peer_avg_amount AS score,
    if(amount / peer_avg_amount >= 5, 'high', 'medium') AS severity
FROM with_peers
WHERE lifetime_avg_amount IS NULL AND amount / peer_avg_amount >= 2
