-- Each key's figures over the horizons that end at the newest event.
WITH aged AS (
    SELECT *, (max(epoch_us(event_time)) OVER () - epoch_us(event_time)) // 3600000000 AS hours_old
    FROM activity_log
)
SELECT user_id, direction,
    count(*) FILTER (hours_old < 3) AS tx_count_3_hours,
    avg(amount) FILTER (hours_old < 3) AS avg_amount_3_hours,
    count(DISTINCT counterparty) FILTER (hours_old < 3) AS counterparties_3_hours,
    count(*) FILTER (hours_old < 168) AS tx_count_7_days,
    avg(amount) FILTER (hours_old < 168) AS avg_amount_7_days,
    count(DISTINCT counterparty) FILTER (hours_old < 168) AS counterparties_7_days,
    count(*) FILTER (hours_old < 504) AS tx_count_3_weeks,
    avg(amount) FILTER (hours_old < 504) AS avg_amount_3_weeks,
    count(DISTINCT counterparty) FILTER (hours_old < 504) AS counterparties_3_weeks,
    count(*) FILTER (hours_old < 2160) AS tx_count_3_months,
    avg(amount) FILTER (hours_old < 2160) AS avg_amount_3_months,
    count(DISTINCT counterparty) FILTER (hours_old < 2160) AS counterparties_3_months,
    count(*) AS tx_count_lifetime,
    avg(amount) AS avg_amount_lifetime,
    count(DISTINCT counterparty) AS counterparties_lifetime
FROM aged
GROUP BY user_id, direction
