-- uses: dated_events
SELECT
    to_timestamp(first_hour * 3600) AS period_start,
    to_timestamp((first_hour + 24) * 3600) AS period_end,
    count(*) AS event_count,
    avg(if(status = 'success', 100, 0)) AS availability,
    coalesce(avg(duration_ms), 0) AS avg_latency_ms,
    count(*) FILTER (status = 'failed') AS error_count
FROM (SELECT *, hour_number - unnest(range(24)) AS first_hour FROM dated_events)
GROUP BY first_hour
