-- The log rows of its last ten seconds.
SELECT * FROM activity_log
WHERE ingested_at >= (SELECT max(ingested_at) FROM activity_log) - INTERVAL 10 SECOND
