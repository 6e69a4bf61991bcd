-- Closed 3-hour windows, in which a leg counts only if they were open when its month arrived.
WITH placed AS (
    SELECT *, date_trunc('month', timezone('UTC', kafka_ts)) AS arrival_month
    FROM $legs_in_windows
    WHERE window_name = '3_hours'
), watermarks AS (
    SELECT arrival_month,
        max(max(event_time)) OVER (
            ORDER BY arrival_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - INTERVAL 10 MINUTE AS on_arrival,
        max(max(event_time)) OVER () - INTERVAL 10 MINUTE AS at_end
    FROM placed
    GROUP BY arrival_month
)
SELECT user_id, direction, window_start, window_end, count(*) AS tx_count,
    sum(amount) AS total_amount
FROM placed JOIN watermarks USING (arrival_month)
WHERE (on_arrival IS NULL OR window_end > on_arrival) AND window_end <= at_end
GROUP BY user_id, direction, window_start, window_end
