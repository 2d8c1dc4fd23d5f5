-- uses: current_forecasts
SELECT
    date,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS value,
    coalesce(sum(value_lower) FILTER (isfinite(value_lower)), 0) AS value_lower,
    coalesce(sum(value_upper) FILTER (isfinite(value_upper)), 0) AS value_upper
FROM current_forecasts
GROUP BY date
