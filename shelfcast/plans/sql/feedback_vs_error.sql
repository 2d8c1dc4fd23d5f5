-- uses: matched_forecasts
WITH reports AS (
    SELECT DISTINCT * FROM feedback WHERE issue_type IN ('Overforecast', 'Underforecast')
), checked AS (
    SELECT
        *,
        (
            SELECT round(sum(miss), 4)
            FROM matched_forecasts AS f
            WHERE f.item_id = r.item_id
                AND f.date = date_trunc('month', make_timestamp(epoch_us(r.created_at)))
                AND (coalesce(r.region, '') = '' OR f.region = r.region)
        ) AS gap
    FROM reports AS r
)
SELECT
    issue_type,
    severity,
    count(*) AS reports,
    count(gap) AS with_evidence,
    count(*) FILTER (if(issue_type = 'Overforecast', gap > 0, gap < 0)) AS confirmed
FROM checked
GROUP BY issue_type, severity
