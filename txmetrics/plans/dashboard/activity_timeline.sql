-- Every second from the first of the last ten with rows to the last.
WITH legs AS (
    SELECT CAST(floor(epoch(ingested_at)) AS BIGINT) AS tick, amount FROM $final_slice
), grid AS (
    SELECT unnest(generate_series(min(tick), max(tick))) AS tick FROM legs
)
SELECT to_timestamp(tick) AS bucket_start, count(amount) AS tx_count,
    coalesce(sum(amount), 0) AS volume
FROM grid LEFT JOIN legs USING (tick)
GROUP BY tick
