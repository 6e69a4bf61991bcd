-- All closed windows when the last 120 minutes arrive one by one, with exact counterparties.
WITH placed AS (
    SELECT *, CAST(greatest(0, 120 + floor(epoch(kafka_ts) / 60)
        - (SELECT floor(epoch(max(kafka_ts)) / 60) FROM transfer_messages)) AS INT) AS batch
    FROM $legs_in_windows
), watermarks AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch) - INTERVAL 10 MINUTE AS watermark
    FROM placed
    GROUP BY batch
), closings AS (
    SELECT window_end, min(batch) AS closing_batch
    FROM (SELECT DISTINCT window_end FROM placed) JOIN watermarks ON window_end <= watermark
    GROUP BY window_end
)
SELECT user_id, direction, window_start, window_end, avg(amount) AS avg_amount,
    count(*) AS tx_count, sum(amount) AS total_amount,
    count(DISTINCT counterparty) AS distinct_counterparties, window_name, closing_batch
FROM placed JOIN closings USING (window_end)
WHERE batch <= closing_batch
GROUP BY ALL
