-- Each linked account with the smallest id that chains of high-severity payments lead it to.
WITH RECURSIVE links AS (
    SELECT user_id, counterparty, amount FROM $scored_log
    WHERE direction = 'sent' AND score >= 5 AND user_id <> counterparty
), both_ways AS (
    SELECT user_id AS one, counterparty AS other FROM links
    UNION
    SELECT counterparty, user_id FROM links
), reached(account_id, origin) AS (
    SELECT one, one FROM both_ways
    UNION
    SELECT other, origin FROM reached JOIN both_ways ON one = account_id WHERE origin < other
), members AS (
    SELECT account_id, min(origin) AS ring_id FROM reached GROUP BY account_id
), amounts AS (
    SELECT ring_id, sum(amount) AS ring_amount
    FROM links JOIN members ON user_id = account_id
    GROUP BY ring_id
)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_amount
FROM members JOIN amounts USING (ring_id)
