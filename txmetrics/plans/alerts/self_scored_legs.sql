-- Every leg of the topic, scored against the mean of all legs of its user and direction.
WITH with_mean AS (
    SELECT msg_partition, msg_offset, user_id, direction, counterparty, amount, event_time, tx_id,
        avg(amount) OVER (PARTITION BY user_id, direction) AS lifetime_avg_amount
    FROM $transaction_legs
)
SELECT *, amount / lifetime_avg_amount AS score,
    CASE WHEN score >= 5 THEN 'high' WHEN score >= 2 THEN 'medium' ELSE 'normal' END AS severity
FROM with_mean
