-- The extremes of each key's 3-hour windows.
WITH placed AS (
    SELECT *, floor(epoch(event_time) / 60) - unnest(range(180)) AS first_minute FROM activity_log
), windows AS (
    SELECT user_id, direction, first_minute, count(*) AS legs, sum(amount) AS amount,
        count(DISTINCT counterparty) AS counterparties
    FROM placed
    GROUP BY user_id, direction, first_minute
)
SELECT user_id, direction, legs AS peak_tx_count,
    to_timestamp(first_minute * 60) AS peak_window_start, amount AS peak_window_amount,
    max(counterparties) OVER (PARTITION BY user_id, direction) AS peak_counterparties
FROM windows
QUALIFY row_number() OVER (PARTITION BY user_id, direction ORDER BY legs DESC, first_minute) = 1
