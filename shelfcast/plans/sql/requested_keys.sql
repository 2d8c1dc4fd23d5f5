-- The keys to forecast, with text ids.
SELECT id, shop_id::VARCHAR AS shop_id, item_id::VARCHAR AS item_id FROM test_keys
