-- uses: dated_events
SELECT
    sys_event_id AS event_id, datetime, model_id, event_type, status, duration_ms, message, service
FROM dated_events
WHERE epoch_us(datetime) >= (SELECT epoch_us(max(datetime)) - 86400000000 FROM dated_events)
ORDER BY datetime DESC
