-- Three accounts that paid each other in a circle on one day, starting from the smallest id.
WITH links AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, user_id AS payer,
        counterparty AS payee, sum(amount) AS amount, count(*) AS payments
    FROM activity_log
    WHERE direction = 'sent' AND user_id <> counterparty
    GROUP BY event_date, payer, payee
)
SELECT a.event_date, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
    least(a.amount, b.amount, c.amount) AS circulated_amount,
    a.payments + b.payments + c.payments AS tx_count
FROM links a
JOIN links b ON b.event_date = a.event_date AND b.payer = a.payee
JOIN links c ON c.event_date = a.event_date AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
