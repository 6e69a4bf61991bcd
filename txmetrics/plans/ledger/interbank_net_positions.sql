-- What each two banks sent each other per day.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
    least(send_entity, receive_entity) AS first_bank,
    greatest(send_entity, receive_entity) AS second_bank,
    count(*) AS tx_count,
    coalesce(sum(amount) FILTER (send_entity < receive_entity), 0) AS first_to_second,
    coalesce(sum(amount) FILTER (send_entity > receive_entity), 0) AS second_to_first,
    first_to_second - second_to_first AS net_amount
FROM activity_log
WHERE direction = 'sent' AND send_entity <> receive_entity
GROUP BY event_date, first_bank, second_bank
