-- Each transfer with an id once, and every one without.
WITH transfers AS (
    SELECT tx_id, send_id, receive_id, amount, event_time FROM $parse_transactions
)
SELECT DISTINCT * FROM transfers WHERE tx_id IS NOT NULL
UNION ALL
SELECT * FROM transfers WHERE tx_id IS NULL
