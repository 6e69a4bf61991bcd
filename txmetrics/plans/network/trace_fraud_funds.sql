-- The moves within five continuations of confirmed fraud.
WITH RECURSIVE moves AS (
    SELECT user_id, counterparty, event_time, tx_id FROM activity_log
    WHERE direction = 'sent' AND user_id <> counterparty
), trail AS (
    SELECT user_id, counterparty, event_time, 0 AS hops
    FROM moves JOIN fraud_labels USING (tx_id)
    WHERE is_fraud
    UNION
    SELECT onward.user_id, onward.counterparty, onward.event_time, hops + 1
    FROM trail JOIN moves onward ON onward.user_id = trail.counterparty
    WHERE hops < 5 AND onward.event_time > trail.event_time
        AND epoch_us(onward.event_time) <= epoch_us(trail.event_time) + 3 * 3600000000
)
SELECT user_id, counterparty, event_time, min(hops) AS hops
FROM trail
GROUP BY user_id, counterparty, event_time
