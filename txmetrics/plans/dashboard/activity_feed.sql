-- The newest 50 legs of the last ten seconds.
SELECT place AS line_no, ingested_at, event_time, user_id, direction, counterparty, amount, tx_id
FROM $log_by_recency
WHERE place <= 50 AND place <= (SELECT count(*) FROM $final_slice)
