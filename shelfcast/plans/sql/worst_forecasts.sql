-- uses: matched_forecasts
SELECT
    date,
    category_id,
    (row_number() OVER worst_first)::INT AS position,
    shop_id,
    item_id,
    value,
    actual,
    round(miss, 4) AS error
FROM matched_forecasts
WINDOW worst_first AS (
    PARTITION BY date, category_id ORDER BY abs(round(miss, 4)) DESC, shop_id, item_id
)
QUALIFY position <= 10
