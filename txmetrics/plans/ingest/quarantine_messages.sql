-- The messages that are not valid, with the first reason that applies.
SELECT msg_partition, msg_offset, kafka_ts, msg_value,
    CASE WHEN body IS NULL THEN 'malformed'
        WHEN event_time IS NULL THEN 'bad_date'
        ELSE 'bad_amount' END AS reason
FROM $decoded_messages
WHERE amount IS NULL OR event_time IS NULL
