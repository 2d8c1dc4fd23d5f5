-- uses: monthly_totals
SELECT
    year_month_date,
    shop_id,
    item_id,
    monthly_items,
    lag(monthly_items, 1, 0) OVER series AS monthly_items_lag_1,
    lag(monthly_items, 12, 0) OVER series AS monthly_items_lag_12,
    if(count(*) OVER three = 3, avg(monthly_items) OVER three, 0) AS rolling_mean_3,
    if(count(*) OVER six = 6, avg(monthly_items) OVER six, 0) AS rolling_mean_6,
    if(count(*) OVER three = 3, stddev_samp(monthly_items) OVER three, 0) AS rolling_std_3,
    if(count(*) OVER six = 6, stddev_samp(monthly_items) OVER six, 0) AS rolling_std_6,
    coalesce(lag(monthly_items, 1) OVER series - lag(monthly_items, 3) OVER series, 0) AS trend_3
FROM monthly_totals
WINDOW
    series AS (PARTITION BY shop_id, item_id ORDER BY year_month_date),
    three AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    six AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
