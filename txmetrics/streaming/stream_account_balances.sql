-- Every account after all valid messages between two known accounts.
WITH legs AS (
    SELECT user_id AS account_id, direction, amount FROM $transaction_legs
    WHERE user_id IN (SELECT account_id FROM accounts)
        AND counterparty IN (SELECT account_id FROM accounts)
)
SELECT account_id,
    coalesce(sum(amount) FILTER (direction = 'sent'), 0) AS debits,
    coalesce(sum(amount) FILTER (direction = 'received'), 0) AS credits,
    balance - debits + credits AS closing_balance
FROM accounts LEFT JOIN legs USING (account_id)
GROUP BY account_id, balance
