-- Every account after the funded requests.
SELECT account_id, bank, balance AS opening_balance,
    coalesce(sum(amount) FILTER (direction = 'sent'), 0) AS debits,
    coalesce(sum(amount) FILTER (direction = 'received'), 0) AS credits,
    balance - debits + credits AS closing_balance
FROM accounts LEFT JOIN $account_statements USING (account_id)
GROUP BY account_id, bank, balance
