-- Every second with legs that ends at or before the watermark.
SELECT to_timestamp(floor(epoch(event_time))) AS bucket_start, count(*) AS tx_count,
    sum(amount) AS volume, max(amount) AS max_amount
FROM $transaction_legs
GROUP BY bucket_start
QUALIFY bucket_start + INTERVAL 1 SECOND <= max(max(event_time)) OVER () - INTERVAL 10 MINUTE
