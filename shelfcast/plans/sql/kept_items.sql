-- One item per name and category.
SELECT min(item_id::VARCHAR) AS item_id, item_name, item_category_id::VARCHAR AS item_category_id
FROM items_raw
GROUP BY item_name, item_category_id
