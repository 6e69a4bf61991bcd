-- Payments below 1000 that bring the last 24 hours' such payments to one payee to 1000 or more.
SELECT user_id, counterparty, amount, event_time, tx_id,
    count(*) OVER last_day AS part_count, sum(amount) OVER last_day AS combined_amount
FROM activity_log
WHERE direction = 'sent' AND user_id <> counterparty AND amount < 1000
WINDOW last_day AS (
    PARTITION BY user_id, counterparty ORDER BY epoch_us(event_time)
    RANGE BETWEEN 24 * 3600000000 PRECEDING AND CURRENT ROW)
QUALIFY part_count > 1 AND combined_amount >= 1000 - 0.0001
