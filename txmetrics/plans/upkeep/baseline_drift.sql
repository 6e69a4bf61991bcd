-- Successive snapshot rows of one key between which the count fell or the average doubled or halved.
WITH once AS (
    SELECT * FROM lifetime_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY user_id, direction, processed_at
        ORDER BY lifetime_avg_amount DESC, lifetime_tx_count DESC) = 1
), steps AS (
    SELECT user_id, direction, processed_at, lifetime_avg_amount, lifetime_tx_count,
        lag(processed_at) OVER in_time AS previous_processed_at,
        lag(lifetime_avg_amount) OVER in_time AS previous_avg_amount,
        lag(lifetime_tx_count) OVER in_time AS previous_tx_count
    FROM once
    WINDOW in_time AS (PARTITION BY user_id, direction ORDER BY processed_at)
)
SELECT *,
    CASE WHEN lifetime_tx_count < previous_tx_count THEN 'count_fell'
        WHEN lifetime_avg_amount = previous_avg_amount THEN NULL
        WHEN lifetime_avg_amount >= 2 * previous_avg_amount THEN 'average_rose'
        WHEN 2 * lifetime_avg_amount <= previous_avg_amount THEN 'average_fell' END AS problem
FROM steps
WHERE previous_tx_count > 0 AND problem IS NOT NULL
