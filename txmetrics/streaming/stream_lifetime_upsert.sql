-- All-time totals and last arrival per user and direction.
SELECT user_id, direction, avg(amount) AS lifetime_avg_amount, count(*) AS lifetime_tx_count,
    sum(amount) AS lifetime_total_amount, max(kafka_ts) AS last_seen
FROM $transaction_legs
GROUP BY user_id, direction
