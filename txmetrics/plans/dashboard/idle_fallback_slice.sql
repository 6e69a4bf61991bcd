-- The newest 30 log rows.
SELECT * EXCLUDE (place) FROM $log_by_recency WHERE place <= 30
