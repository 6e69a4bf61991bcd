-- A sent and a received row for each valid message.
SELECT msg_partition, msg_offset,
    unnest([send_id, receive_id]) AS user_id,
    unnest(['sent', 'received']) AS direction,
    unnest([receive_id, send_id]) AS counterparty,
    amount, event_time, tx_id, send_entity, receive_entity, tx_type, kafka_ts
FROM $parse_transactions
