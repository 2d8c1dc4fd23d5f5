-- uses: current_forecasts
SELECT
    coalesce(trunc(fsum(value) FILTER (isfinite(value))), 0)::BIGINT AS total_units,
    count(DISTINCT shop_id) AS stores_count,
    (SELECT coalesce(avg(mape), 0) FROM past_evaluations WHERE isfinite(mape)) AS avg_mape
FROM current_forecasts
