-- uses: dated_events
SELECT
    to_timestamp(hour_number * 3600) AS hour_start,
    count(*) AS event_count,
    count(*) FILTER (status = 'failed') AS error_count
FROM dated_events
GROUP BY hour_number
