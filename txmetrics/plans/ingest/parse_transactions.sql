-- The valid messages, field by field.
SELECT msg_partition, msg_offset,
    body ->> 'msg_entity' AS msg_entity, body ->> 'app_type' AS app_type,
    body ->> 'send_entity' AS send_entity, body ->> 'receive_entity' AS receive_entity,
    body ->> 'send_id' AS send_id, body ->> 'receive_id' AS receive_id,
    amount, date, body ->> 'tx_type' AS tx_type, body ->> 'tx_id' AS tx_id, kafka_ts, event_time
FROM $decoded_messages
WHERE amount IS NOT NULL AND event_time IS NOT NULL
