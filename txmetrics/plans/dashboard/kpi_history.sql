-- The headline figures and top user of every ten seconds with rows.
WITH legs AS (
    SELECT to_timestamp(floor(epoch(ingested_at) / 10) * 10) AS interval_start, user_id, amount
    FROM activity_log
), figures AS (
    SELECT interval_start, count(*) AS tx_count, count(DISTINCT user_id) AS active_users,
        sum(amount) AS total_amount, max(amount) AS max_amount
    FROM legs
    GROUP BY interval_start
), leaders AS (
    SELECT interval_start, user_id AS top_user, sum(amount) AS top_user_volume
    FROM legs
    WHERE user_id IS NOT NULL
    GROUP BY interval_start, user_id
    QUALIFY row_number() OVER (
        PARTITION BY interval_start ORDER BY round(sum(amount), 2) DESC, user_id) = 1
)
SELECT * FROM figures LEFT JOIN leaders USING (interval_start)
