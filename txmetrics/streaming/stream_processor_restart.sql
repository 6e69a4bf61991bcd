-- The control totals of the six outputs when the first run's watermark holds for the second.
WITH legs AS $transaction_legs, windows AS (
    SELECT 'windowed/' || window_name AS output_name, user_id, direction,
        count(*) AS legs, sum(amount) AS amount
    FROM $legs_in_windows
    WHERE window_end <= (SELECT max(event_time) FROM legs) - INTERVAL 10 MINUTE
        AND (kafka_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00' OR window_end > (
            SELECT coalesce(max(event_time) - INTERVAL 10 MINUTE, '-infinity') FROM legs
            WHERE kafka_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00'))
    GROUP BY window_name, user_id, direction, window_start
), written AS (
    SELECT * FROM windows
    UNION ALL
    SELECT 'lifetime', user_id, direction, count(*), sum(amount) FROM legs
    GROUP BY user_id, direction
    UNION ALL
    SELECT 'recent_transactions', user_id, direction, 1, amount FROM legs
)
SELECT output_name, count(direction) AS row_count,
    count(DISTINCT row(user_id, direction)) FILTER (direction IS NOT NULL) AS key_count,
    CAST(coalesce(sum(written.legs), 0) AS BIGINT) AS leg_count,
    coalesce(sum(amount), 0) AS total_amount
FROM unnest(['windowed/3_hours', 'windowed/7_days', 'windowed/3_weeks', 'windowed/3_months',
    'lifetime', 'recent_transactions']) outputs(output_name)
LEFT JOIN written USING (output_name)
GROUP BY output_name
