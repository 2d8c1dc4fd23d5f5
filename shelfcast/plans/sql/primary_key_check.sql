-- uses: kept_items
WITH offered (table_name, key_value, content) AS (
    SELECT 'categories', item_category_id::VARCHAR, hash(t) FROM item_categories_raw AS t
    UNION ALL SELECT 'shops', shop_id::VARCHAR, hash(t) FROM shops_raw AS t
    UNION ALL SELECT 'items', item_id, hash(t) FROM kept_items AS t
    UNION ALL SELECT 'predictions', id, hash(t) FROM past_predictions AS t
    UNION ALL SELECT 'feedback', event_id, hash(t) FROM feedback AS t
    UNION ALL SELECT 'model_evaluation', id::VARCHAR, hash(t) FROM past_evaluations AS t
    UNION ALL SELECT 'system_events', sys_event_id, hash(t) FROM system_events AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM offered
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
