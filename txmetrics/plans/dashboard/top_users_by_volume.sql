-- The ten named users with the most volume in the last ten seconds.
SELECT row_number() OVER (ORDER BY round(sum(amount), 2) DESC, user_id) AS line_no,
    user_id, sum(amount) AS volume
FROM $final_slice
WHERE user_id IS NOT NULL
GROUP BY user_id
QUALIFY line_no <= 10
