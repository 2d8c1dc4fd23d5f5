-- uses: matched_forecasts
SELECT
    date,
    count(*) AS samples,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss ^ 2)) AS rmse,
    median(abs(miss)) AS medae,
    if(min(actual) < max(actual), 1 - sum(miss ^ 2) / sum((actual - mean) ^ 2), NULL) AS r2
FROM (SELECT *, avg(actual) OVER (PARTITION BY date) AS mean FROM matched_forecasts)
GROUP BY date
