-- The newest stored row per user and direction.
SELECT * FROM lifetime_snapshots
QUALIFY row_number() OVER (
    PARTITION BY user_id, direction
    ORDER BY processed_at DESC, lifetime_avg_amount DESC, lifetime_tx_count DESC,
        lifetime_total_amount DESC, lifetime_distinct_counterparties DESC) = 1
