-- Sent legs of 90% to 100% of what their user received in the three hours before.
SELECT user_id, counterparty, event_time, tx_id, amount,
    count(*) FILTER (direction = 'received') OVER just_before AS inflow_count,
    sum(amount) FILTER (direction = 'received') OVER just_before AS inflow_amount
FROM activity_log
WHERE user_id IS NOT NULL
WINDOW just_before AS (
    PARTITION BY user_id ORDER BY epoch_us(event_time)
    RANGE BETWEEN 3 * 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY direction = 'sent'
    AND amount BETWEEN 0.9 * inflow_amount - 0.0001 AND inflow_amount + 0.0001
