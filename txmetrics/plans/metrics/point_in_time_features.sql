-- Each leg with the count and mean of its key's strictly earlier legs. Frames are microseconds.
SELECT user_id, direction, counterparty, amount, event_time, tx_id,
    count(*) OVER last_3_hours AS tx_count_3_hours,
    avg(amount) OVER last_3_hours AS avg_amount_3_hours,
    count(*) OVER last_7_days AS tx_count_7_days,
    avg(amount) OVER last_7_days AS avg_amount_7_days,
    count(*) OVER last_3_weeks AS tx_count_3_weeks,
    avg(amount) OVER last_3_weeks AS avg_amount_3_weeks,
    count(*) OVER last_3_months AS tx_count_3_months,
    avg(amount) OVER last_3_months AS avg_amount_3_months,
    count(*) OVER all_earlier AS tx_count_lifetime,
    avg(amount) OVER all_earlier AS avg_amount_lifetime
FROM activity_log
WINDOW in_time AS (PARTITION BY user_id, direction ORDER BY epoch_us(event_time)),
    last_3_hours AS (in_time RANGE BETWEEN 3 * 3600000000 PRECEDING AND 1 PRECEDING),
    last_7_days AS (in_time RANGE BETWEEN 168 * 3600000000 PRECEDING AND 1 PRECEDING),
    last_3_weeks AS (in_time RANGE BETWEEN 504 * 3600000000 PRECEDING AND 1 PRECEDING),
    last_3_months AS (in_time RANGE BETWEEN 2160 * 3600000000 PRECEDING AND 1 PRECEDING),
    all_earlier AS (in_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
