-- uses: valid_sales, current_forecasts
WITH sold AS (
    SELECT year_month_date, sum(item_cnt_day) AS actual_units FROM valid_sales GROUP BY ALL
), expected AS (
    SELECT
        date_trunc('month', date)::DATE AS year_month_date,
        sum(value) FILTER (isfinite(value)) AS value,
        sum(value_lower) FILTER (isfinite(value_lower)) AS value_lower,
        sum(value_upper) FILTER (isfinite(value_upper)) AS value_upper
    FROM current_forecasts
    GROUP BY ALL
)
SELECT * FROM sold FULL JOIN expected USING (year_month_date)
