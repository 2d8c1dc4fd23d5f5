-- uses: current_forecasts, lag_features
SELECT
    f.*,
    m.monthly_items AS actual,
    f.value - m.monthly_items AS miss,
    m.monthly_items_lag_1,
    m.rolling_mean_3
FROM current_forecasts AS f
JOIN lag_features AS m
    ON f.date = m.year_month_date
    AND f.shop_id::VARCHAR = m.shop_id
    AND f.item_id::VARCHAR = m.item_id
WHERE isfinite(f.value) AND m.monthly_items >= 0
