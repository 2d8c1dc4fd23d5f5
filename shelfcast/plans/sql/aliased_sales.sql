-- uses: valid_sales
SELECT s.* REPLACE (coalesce(a.target_id::VARCHAR, s.item_id) AS item_id)
FROM valid_sales AS s
LEFT JOIN item_aliases AS a ON s.item_id = a.item_id::VARCHAR
