-- uses: current_forecasts
SELECT current_forecasts.*, versions
FROM current_forecasts
JOIN (
    SELECT date, shop_id, item_id, count(DISTINCT id) AS versions FROM past_predictions GROUP BY ALL
) USING (date, shop_id, item_id)
