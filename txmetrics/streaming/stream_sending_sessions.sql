-- Each sender's transfers, cut at pauses of over ten minutes, as far as they have closed.
WITH transfers AS (
    SELECT *,
        coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 10 MINUTE, true) AS opens
    FROM $parse_transactions
    WINDOW in_time AS (PARTITION BY send_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY send_id ORDER BY event_time) AS session_no
    FROM transfers
)
SELECT send_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    count(*) AS tx_count, sum(amount) AS total_amount,
    count(DISTINCT receive_id) AS distinct_receivers
FROM numbered
GROUP BY send_id, session_no
QUALIFY last_event_time + INTERVAL 10 MINUTE <= max(max(event_time)) OVER () - INTERVAL 10 MINUTE
