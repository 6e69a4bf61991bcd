-- All-time figures per user and direction.
SELECT user_id, direction, avg(amount) AS lifetime_avg_amount, count(*) AS lifetime_tx_count,
    sum(amount) AS lifetime_total_amount,
    count(DISTINCT counterparty) AS lifetime_distinct_counterparties
FROM activity_log
GROUP BY user_id, direction
