-- The archived windows with flat bounds.
SELECT user_id, direction, time_window.start_ts AS window_start, time_window.end_ts AS window_end,
    avg_amount, tx_count, total_amount, distinct_counterparties, window_name, processed_at
FROM stored_windows
