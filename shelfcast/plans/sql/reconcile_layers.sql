-- uses: judged_sales, monthly_totals
WITH daily AS (
    SELECT
        date_trunc('month', day)::DATE AS year_month_date,
        count(*) AS raw_rows,
        count(*) FILTER (defect IS NULL) AS valid_rows,
        sum(item_cnt_day) FILTER (defect IS NULL) AS valid_units
    FROM judged_sales
    GROUP BY ALL
), monthly AS (
    SELECT
        year_month_date,
        count(*) AS monthly_rows,
        count(*) FILTER (monthly_items < 0) AS negative_rows,
        sum(monthly_items) FILTER (monthly_items < 0) AS negative_units,
        sum(monthly_items) FILTER (monthly_items >= 0) AS training_units
    FROM monthly_totals
    GROUP BY ALL
)
SELECT
    year_month_date,
    raw_rows,
    valid_rows,
    coalesce(monthly_rows, 0) AS monthly_rows,
    coalesce(negative_rows, 0) AS negative_rows,
    coalesce(valid_units, 0) AS valid_units,
    coalesce(negative_units, 0) AS negative_units,
    coalesce(training_units, 0) AS training_units
FROM daily
LEFT JOIN monthly USING (year_month_date)
