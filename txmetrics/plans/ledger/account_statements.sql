-- Both movements of every funded request, with the account's balance after each.
WITH movements AS (
    SELECT unnest([send_id, receive_id]) AS account_id, unnest(['sent', 'received']) AS direction,
        unnest([-amount, amount]) AS change, request_id, requested_at, amount
    FROM transfer_requests JOIN $funds_check USING (request_id)
    WHERE status = 'funded'
)
SELECT account_id, row_number() OVER in_order AS line_no, request_id, direction, requested_at,
    amount, balance + sum(change) OVER in_order AS balance_after
FROM movements JOIN accounts USING (account_id)
WINDOW in_order AS (PARTITION BY account_id ORDER BY requested_at, request_id, direction DESC)
