-- The newest 40 legs by event time of the 20 users with the latest events.
WITH legs AS $self_scored_legs, users AS (
    SELECT user_id FROM legs
    GROUP BY user_id
    ORDER BY max(event_time) DESC, user_id NULLS FIRST
    LIMIT 20
)
SELECT row_number() OVER (
    ORDER BY event_time DESC, tx_id NULLS FIRST, direction, legs.user_id NULLS FIRST,
        counterparty NULLS FIRST, amount) AS line_no,
    legs.* EXCLUDE (msg_partition, msg_offset)
FROM legs SEMI JOIN users ON legs.user_id IS NOT DISTINCT FROM users.user_id
QUALIFY line_no <= 40
