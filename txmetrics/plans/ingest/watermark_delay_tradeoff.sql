-- Per delay, the messages dated more than that before the newest event of earlier batches.
WITH arrivals AS (
    SELECT amount, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time) AS behind
    FROM $parse_transactions
    WINDOW earlier AS (
        ORDER BY floor(epoch_us(kafka_ts) / 1e7) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), delays AS (
    SELECT unnest([0, 60, 600, 3600, 21600, 86400, 604800, 2592000])::DOUBLE AS delay_seconds
)
SELECT delay_seconds, count(amount) AS message_count,
    count(*) FILTER (behind > delay_seconds * 1e6) AS late_count,
    late_count / nullif(message_count, 0) AS late_share,
    coalesce(sum(amount) FILTER (behind > delay_seconds * 1e6), 0) AS late_amount
FROM delays LEFT JOIN arrivals ON true
GROUP BY delay_seconds
