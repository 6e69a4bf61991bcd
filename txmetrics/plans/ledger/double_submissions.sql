-- Runs of two or more requests for the same payment, at most a minute apart.
WITH proper AS (
    SELECT *,
        coalesce(requested_at > lag(requested_at) OVER in_time + INTERVAL 1 MINUTE, true) AS opens
    FROM transfer_requests
    WHERE isfinite(amount) AND amount > 0 AND send_id IS NOT NULL AND receive_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY send_id, receive_id, amount ORDER BY requested_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_time AS burst_no
    FROM proper
    WINDOW in_time AS (PARTITION BY send_id, receive_id, amount ORDER BY requested_at)
)
SELECT send_id, receive_id, amount,
    min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
    first(request_id ORDER BY requested_at, request_id) AS first_request_id,
    count(*) AS submissions, amount * (count(*) - 1) AS extra_amount
FROM numbered
GROUP BY send_id, receive_id, amount, burst_no
HAVING count(*) > 1
