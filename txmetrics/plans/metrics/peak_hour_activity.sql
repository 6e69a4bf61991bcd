-- Sent legs inside and outside each schedule's peak hours.
WITH entries AS (
    SELECT schedule_id, unnest(string_split(coalesce(peak_hours, 'unset'), ',')) AS entry
    FROM peak_schedules
), ranges AS (
    SELECT schedule_id, regexp_full_match(entry, ' *([0-9]+ *- *[0-9]+ *)?') AS is_valid,
        try_cast(split_part(entry, '-', 1) AS HUGEINT) AS low,
        try_cast(split_part(entry, '-', 2) AS HUGEINT) AS high,
        unnest(range(24)) AS clock
    FROM entries
), schedule_hours AS (
    SELECT schedule_id, clock, bool_and(is_valid) AS is_valid,
        coalesce(bool_or(if(low > high, clock >= low OR clock < high,
            clock >= low AND clock < high)), false) AS is_peak
    FROM ranges
    GROUP BY schedule_id, clock
), figures AS (
    SELECT schedule_id,
        count(DISTINCT clock) FILTER (is_peak) AS peak_hour_count,
        count(amount) FILTER (is_peak) AS peak_tx_count,
        coalesce(sum(amount) FILTER (is_peak), 0) AS peak_volume,
        count(amount) FILTER (NOT is_peak) AS offpeak_tx_count,
        coalesce(sum(amount) FILTER (NOT is_peak), 0) AS offpeak_volume
    FROM schedule_hours
    LEFT JOIN (
        SELECT hour(timezone('UTC', event_time)) AS clock, amount
        FROM activity_log WHERE direction = 'sent'
    ) USING (clock)
    WHERE is_valid
    GROUP BY schedule_id
)
SELECT schedule_id, peak_hour_count IS NOT NULL AS is_valid, figures.* EXCLUDE (schedule_id)
FROM peak_schedules LEFT JOIN figures USING (schedule_id)
