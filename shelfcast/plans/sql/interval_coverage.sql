-- uses: matched_forecasts
SELECT
    date,
    region,
    count(*) AS samples,
    count(*) FILTER (actual < value_lower) AS below,
    count(*) FILTER (actual BETWEEN value_lower AND value_upper) AS inside,
    count(*) FILTER (actual >= value_lower AND actual > value_upper) AS above,
    inside / samples AS coverage,
    avg(value_upper - value_lower) AS mean_width
FROM matched_forecasts
WHERE isfinite(value_lower) AND isfinite(value_upper)
GROUP BY date, region
