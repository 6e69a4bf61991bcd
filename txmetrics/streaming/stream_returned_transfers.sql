-- Each transfer paired with every one of the same amount back within three hours.
WITH transfers AS $parse_transactions
SELECT outward.msg_partition, outward.msg_offset,
    back.msg_partition AS return_partition, back.msg_offset AS return_offset,
    outward.send_id, outward.receive_id, outward.amount, outward.event_time,
    back.event_time AS return_time
FROM transfers outward
JOIN transfers back ON back.send_id = outward.receive_id AND back.receive_id = outward.send_id
    AND back.amount = outward.amount
WHERE outward.send_id <> outward.receive_id AND back.event_time > outward.event_time
    AND back.event_time <= outward.event_time + INTERVAL 3 HOUR
