-- Each request's banks, its sender's balance and the first status that applies.
SELECT request_id, sender.bank AS send_entity, receiver.bank AS receive_entity,
    sender.balance AS sender_balance,
    CASE WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount'
        WHEN sender.account_id IS NULL THEN 'unknown_sender'
        WHEN receiver.account_id IS NULL THEN 'unknown_receiver'
        WHEN amount > sender.balance THEN 'insufficient_funds'
        ELSE 'funded' END AS status
FROM transfer_requests
LEFT JOIN accounts sender ON send_id = sender.account_id
LEFT JOIN accounts receiver ON receive_id = receiver.account_id
