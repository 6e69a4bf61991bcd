-- The log with each row's place in the feeds: newest first, ties by the other columns.
SELECT *, row_number() OVER (
    ORDER BY ingested_at DESC, tx_id NULLS FIRST, direction, user_id NULLS FIRST,
        counterparty NULLS FIRST, amount, event_time, send_entity NULLS FIRST,
        receive_entity NULLS FIRST, tx_type NULLS FIRST) AS place
FROM activity_log
