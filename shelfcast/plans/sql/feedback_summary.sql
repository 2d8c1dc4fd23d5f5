WITH reports AS (SELECT DISTINCT * FROM feedback)
SELECT
    issue_type,
    severity,
    count(*) AS total,
    (SELECT count(*) FROM reports) AS total_reports,
    (SELECT count(DISTINCT issue_type) FROM reports) AS issue_types
FROM reports
GROUP BY issue_type, severity
ORDER BY total DESC
