-- uses: recent_events
SELECT
    coalesce(round_even(avg(if(status = 'success', 100, 0)), 1), 0) AS availability,
    coalesce(round_even(avg(duration_ms), 1), 0) AS avg_latency_ms,
    count(*) FILTER (status = 'failed') AS error_count
FROM recent_events
