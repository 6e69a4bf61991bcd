-- Every topic record with its JSON object, instant and amount, each null if it is not valid.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM transfer_messages
), objects AS (
    SELECT * EXCLUDE (text),
        CASE WHEN try(json_type(text)) = 'OBJECT' THEN try_cast(text AS JSON) END AS body
    FROM texts
), fields AS (
    SELECT *, body ->> 'date' AS date,
        CASE WHEN json_type(body -> 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'amount' AS DOUBLE) END AS number
    FROM objects
)
SELECT * EXCLUDE (number),
    CASE WHEN isfinite(number) AND number > 0 THEN number END AS amount,
    CASE
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
            THEN timezone('UTC', try_cast(date AS TIMESTAMP))
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)')
            THEN try_cast(date AS TIMESTAMPTZ)
    END AS event_time
FROM fields
