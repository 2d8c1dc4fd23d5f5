-- uses: kept_items
SELECT DISTINCT *
FROM past_predictions
WHERE region IS NOT NULL
    AND shop_id IN (SELECT shop_id FROM shops_raw)
    AND item_id::VARCHAR IN (SELECT item_id FROM kept_items)
    AND (category_id IS NULL OR category_id IN (SELECT item_category_id FROM item_categories_raw))
