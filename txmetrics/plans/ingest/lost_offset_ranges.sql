-- The gaps between neighbouring offsets of each partition.
SELECT msg_partition,
    lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
    lag(kafka_ts) OVER in_order AS previous_arrival,
    kafka_ts AS next_arrival
FROM transfer_messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
