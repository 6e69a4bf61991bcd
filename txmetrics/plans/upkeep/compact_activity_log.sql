-- The log's control totals per ingestion date.
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_row_count, sum(amount) AS total_amount,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM activity_log whole_row
GROUP BY ingest_date
