-- Sent and received volume of the last ten seconds.
SELECT direction, sum(amount) AS volume,
    row_number() OVER (ORDER BY round(sum(amount), 2) DESC, direction) AS line_no
FROM $final_slice
GROUP BY direction
