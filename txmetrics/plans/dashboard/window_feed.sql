-- Per horizon, the 30 most recently written windows of the last active users.
WITH windows AS (
    SELECT w.* FROM $flatten_stored_windows w
    SEMI JOIN $last_active_users u ON w.user_id IS NOT DISTINCT FROM u.user_id
)
SELECT row_number() OVER (
    PARTITION BY window_name
    ORDER BY processed_at DESC, window_end DESC NULLS LAST, user_id NULLS FIRST, direction,
        window_start NULLS FIRST, avg_amount, tx_count, total_amount, distinct_counterparties
    ) AS line_no, *
FROM windows
QUALIFY line_no <= 30
