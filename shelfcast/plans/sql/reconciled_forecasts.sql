-- uses: current_forecasts, monthly_totals
WITH expected AS (
    SELECT date, shop_id, item_id, value FROM current_forecasts WHERE isfinite(value)
), sold AS (
    SELECT
        year_month_date AS date,
        shop_id::BIGINT AS shop_id,
        item_id::BIGINT AS item_id,
        monthly_items
    FROM monthly_totals
    WHERE year_month_date IN (SELECT date FROM expected)
)
SELECT
    date,
    shop_id,
    CASE
        WHEN value IS NULL THEN 'not_forecast'
        WHEN monthly_items IS NULL THEN 'not_sold'
        WHEN monthly_items < 0 THEN 'net_return'
        ELSE 'matched'
    END AS status,
    count(*) AS pairs,
    coalesce(fsum(value), 0) AS forecast_units,
    coalesce(fsum(monthly_items), 0) AS actual_units
FROM expected
FULL JOIN sold USING (date, shop_id, item_id)
GROUP BY ALL
