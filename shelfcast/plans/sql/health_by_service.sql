-- uses: dated_events
SELECT
    event_date,
    service,
    model_id,
    count(*) AS event_count,
    avg(if(status = 'success', 100, 0)) AS availability,
    coalesce(avg(duration_ms), 0) AS avg_latency_ms,
    count(*) FILTER (status = 'failed') AS error_count
FROM dated_events
GROUP BY event_date, service, model_id
