-- Every leg of the topic, once for each window of each horizon that holds it. Slides are seconds.
WITH per_horizon AS (
    SELECT user_id, direction, counterparty, amount, event_time, kafka_ts,
        unnest(['3_hours', '7_days', '3_weeks', '3_months']) AS window_name,
        unnest([60, 3600, 21600, 86400]) AS slide,
        unnest([180, 168, 84, 90]) AS slides
    FROM $transaction_legs
), placed AS (
    SELECT *, (floor(epoch(event_time) / slide) - unnest(range(slides))) * slide AS start
    FROM per_horizon
)
SELECT * EXCLUDE (slide, slides, start),
    to_timestamp(start) AS window_start, to_timestamp(start + slide * slides) AS window_end
FROM placed
