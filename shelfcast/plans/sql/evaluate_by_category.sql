-- uses: matched_forecasts
SELECT
    category_id,
    count(*) AS samples,
    100 * avg(abs(miss) / nullif(actual, 0)) AS mape,
    avg(miss ^ 2) AS mse,
    sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(miss)) AS mae,
    avg(miss) AS bias,
    min(date) AS test_start_date,
    last_day(max(date)) AS test_end_date
FROM matched_forecasts
WHERE category_id IS NOT NULL
GROUP BY category_id
