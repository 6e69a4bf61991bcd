-- The headline figures of the last ten seconds.
SELECT count(*) AS tx_count, count(DISTINCT user_id) AS active_users,
    coalesce(sum(amount), 0) AS total_amount, coalesce(max(amount), 0) AS max_amount
FROM $final_slice
