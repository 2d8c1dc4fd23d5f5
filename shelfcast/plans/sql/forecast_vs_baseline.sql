-- uses: matched_forecasts
SELECT
    date,
    region,
    count(*) AS samples,
    avg(abs(miss)) AS model_mae,
    avg(abs(monthly_items_lag_1 - actual)) AS lag_mae,
    avg(abs(rolling_mean_3 - actual)) AS rolling_mae,
    1 - model_mae / nullif(lag_mae, 0) AS skill
FROM matched_forecasts
GROUP BY date, region
