-- The last ten seconds by a clock that is five seconds behind.
SELECT * FROM activity_log
WHERE ingested_at >= (SELECT max(ingested_at) FROM activity_log) - INTERVAL 15 SECOND
