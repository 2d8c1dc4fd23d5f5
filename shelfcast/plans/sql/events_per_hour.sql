-- uses: recent_events
WITH numbered AS (
    SELECT event_id, floor(epoch(datetime) / 3600)::BIGINT AS hour_number FROM recent_events
), every_hour AS (
    SELECT unnest(generate_series(min(hour_number), max(hour_number))) AS hour_number FROM numbered
)
SELECT to_timestamp(hour_number * 3600) AS hour_start, count(event_id) AS event_count
FROM every_hour
LEFT JOIN numbered USING (hour_number)
GROUP BY hour_number
