-- uses: loaded_keys
WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY event_id, is_new) AS namesakes
    FROM (SELECT DISTINCT *, coalesce(created_at >= '2015-10-01', false) AS is_new FROM feedback)
), held AS (
    SELECT * FROM reports
    WHERE length(issue_type) <= 200 AND length(severity) <= 100 AND length(region) <= 100
        AND coalesce(length(description), 0) <= 500
        AND if(is_new, description != '', length(event_id) <= 10 AND namesakes = 1)
        AND (item_id IS NULL OR item_id::VARCHAR IN (
            SELECT key_value FROM loaded_keys WHERE table_name = 'items'
        ))
        AND (category_id IS NULL OR category_id::VARCHAR IN (
            SELECT key_value FROM loaded_keys WHERE table_name = 'categories'
        ))
)
SELECT
    issue_type,
    severity,
    count(*) AS total,
    count(*) FILTER (NOT is_new) AS total_before,
    (SELECT count(*) FROM held) AS total_reports,
    (SELECT count(DISTINCT issue_type) FROM held) AS issue_types
FROM held
GROUP BY issue_type, severity
