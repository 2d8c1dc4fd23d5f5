-- uses: item_catalog, category_catalog, shop_catalog, augmented_sales, last_history
SELECT 'bronze' AS layer, 'categories' AS dataset, count(*) AS row_count FROM item_categories_raw
UNION ALL SELECT 'bronze', 'items', count(*) FROM items_raw
UNION ALL SELECT 'bronze', 'shops', count(*) FROM shops_raw
UNION ALL SELECT 'bronze', 'sales', count(*) FROM sales_raw
UNION ALL SELECT 'bronze', 'test_keys', count(*) FROM test_keys
UNION ALL SELECT 'silver', 'items_features', count(*) FROM item_catalog
UNION ALL SELECT 'silver', 'categories_features', count(*) FROM category_catalog
UNION ALL SELECT 'silver', 'shops_features', count(*) FROM shop_catalog
UNION ALL SELECT 'silver', 'sales_prep', count(*) FROM augmented_sales
UNION ALL SELECT 'silver', 'monthly_sales', count(*) FROM monthly_features
UNION ALL SELECT 'gold', 'items_fe', count(*) FROM item_catalog
UNION ALL SELECT 'gold', 'categories_fe', count(*) FROM category_catalog
UNION ALL SELECT 'gold', 'shops_fe', count(*) FROM shop_catalog
UNION ALL SELECT 'gold', 'last_hist_data', count(*) FROM last_history
UNION ALL SELECT 'gold', 'predictions', count(*) FROM past_predictions
UNION ALL SELECT 'gold', unnest(['feedback', 'model_evaluation', 'system']), 0
