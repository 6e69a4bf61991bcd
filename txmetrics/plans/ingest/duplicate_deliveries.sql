-- The ids that arrived more than once, and the amount of all their deliveries but the first.
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY tx_id ORDER BY kafka_ts, msg_partition, msg_offset) AS nth
    FROM $parse_transactions
    WHERE tx_id IS NOT NULL
)
SELECT tx_id, count(*) AS deliveries,
    count(DISTINCT row(send_id, receive_id, amount, event_time)) AS variants,
    min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival,
    sum(amount) FILTER (nth > 1) AS extra_amount
FROM numbered
GROUP BY tx_id
HAVING count(*) > 1
