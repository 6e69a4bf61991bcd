-- The transfers whose sent and received legs differ in number.
SELECT tx_id,
    if(direction = 'sent', user_id, counterparty) AS send_id,
    if(direction = 'sent', counterparty, user_id) AS receive_id,
    amount, event_time,
    count(*) FILTER (direction = 'sent') AS sent_legs,
    count(*) FILTER (direction = 'received') AS received_legs
FROM activity_log
GROUP BY tx_id, send_id, receive_id, amount, event_time
HAVING sent_legs <> received_legs
