-- Seconds from transfer to arrival, per arrival date and sending bank.
WITH lags AS (
    SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS arrival_date, send_entity,
        (epoch_us(kafka_ts) - epoch_us(event_time)) / 1e6 AS lag
    FROM $parse_transactions
)
SELECT arrival_date, send_entity, count(*) AS message_count,
    count(*) FILTER (lag < 0) AS early_count, count(*) FILTER (lag > 600) AS late_count,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag,
    max(lag) AS max_lag
FROM lags
GROUP BY arrival_date, send_entity
