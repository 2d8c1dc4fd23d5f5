-- Each event that has a time, once, with its UTC day and the number of its clock hour.
SELECT DISTINCT
    *,
    make_timestamp(epoch_us(datetime))::DATE AS event_date,
    floor(epoch(datetime) / 3600)::BIGINT AS hour_number
FROM system_events
WHERE datetime IS NOT NULL
