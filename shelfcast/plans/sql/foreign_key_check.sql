-- uses: kept_items
WITH held (table_name, column_name, missing_id) AS (
    SELECT 'items', 'category_id', item_category_id::BIGINT FROM kept_items
    UNION ALL SELECT 'predictions', 'item_id', item_id FROM past_predictions
    UNION ALL SELECT 'predictions', 'shop_id', shop_id FROM past_predictions
    UNION ALL SELECT 'predictions', 'category_id', category_id FROM past_predictions
    UNION ALL SELECT 'feedback', 'item_id', item_id FROM feedback
    UNION ALL SELECT 'feedback', 'category_id', category_id FROM feedback
    UNION ALL SELECT 'model_evaluation', 'category_id', category_id FROM past_evaluations
), known (column_name, missing_id) AS (
    SELECT 'item_id', item_id::BIGINT FROM kept_items
    UNION ALL SELECT 'shop_id', shop_id FROM shops_raw
    UNION ALL SELECT 'category_id', item_category_id FROM item_categories_raw
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM held
ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
