-- uses: monthly_features
WITH names AS (
    SELECT unnest([
        'month', 'avg_price', 'monthly_items', 'monthly_items_lag_1', 'monthly_items_lag_12',
        'rolling_mean_3', 'rolling_mean_6', 'rolling_std_3', 'rolling_std_6', 'trend_3',
        'group_avg_region_category', 'group_avg_category_age', 'group_avg_segment_age'
    ]) AS column_name
), numbers AS (
    SELECT COLUMNS('^(month|avg_price|rolling_|trend_|group_avg_)')::DOUBLE FROM monthly_features
), cells AS (
    UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT
    column_name,
    count(number) AS row_count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS max_value
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name
