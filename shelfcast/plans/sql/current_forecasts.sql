-- The newest prediction for each month, shop and item.
SELECT *
FROM past_predictions
WHERE date IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, shop_id, item_id ORDER BY created_at DESC NULLS LAST, id DESC
)
