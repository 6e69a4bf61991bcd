-- The log rows of at least twice the average of their last ended window, per horizon.
WITH baselined AS (
    SELECT l.user_id, l.direction, counterparty, amount, event_time, tx_id,
        window_name, window_end, avg_amount, amount / if(avg_amount = 0, 1, avg_amount) AS score
    FROM (SELECT *, row_number() OVER () AS leg FROM activity_log) l
    JOIN $flatten_stored_windows s
        ON l.user_id IS NOT DISTINCT FROM s.user_id AND l.direction = s.direction
        AND window_end <= event_time
    QUALIFY row_number() OVER (
        PARTITION BY leg, window_name ORDER BY window_end DESC, avg_amount DESC) = 1
)
SELECT *, if(score >= 5, 'high', 'medium') AS severity FROM baselined WHERE score >= 2
