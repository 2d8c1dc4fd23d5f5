-- uses: offered_cells
-- Every distinct row offered for serving and whether it loads; a table without rows has a null one.
WITH primary_keys (table_name, key_column) AS (
    VALUES
        ('categories', 'category_id'), ('shops', 'shop_id'), ('items', 'item_id'),
        ('predictions', 'id'), ('feedback', 'event_id'), ('model_evaluation', 'id'),
        ('system_events', 'sys_event_id')
), offered AS (
    SELECT
        table_name,
        row_id,
        copies,
        bool_or(is_missing OR is_too_long) AS is_broken,
        max(cell) FILTER (column_name = key_column) AS key_value,
        max(cell) FILTER (column_name = 'category_id') AS category_id,
        max(cell) FILTER (column_name = 'shop_id') AS shop_id,
        max(cell) FILTER (column_name = 'item_id') AS item_id
    FROM offered_cells
    JOIN primary_keys USING (table_name)
    GROUP BY table_name, row_id, copies
), sound AS (
    SELECT * FROM offered
    QUALIFY count(*) OVER (PARTITION BY table_name, key_value) = 1 AND NOT is_broken
), placed AS (
    SELECT * FROM sound
    WHERE (category_id IS NULL
            OR category_id IN (SELECT key_value FROM sound WHERE table_name = 'categories'))
        AND (shop_id IS NULL OR shop_id IN (SELECT key_value FROM sound WHERE table_name = 'shops'))
), loaded AS (
    SELECT table_name, row_id, true AS is_loaded FROM placed
    WHERE item_id IS NULL OR item_id IN (SELECT key_value FROM placed WHERE table_name = 'items')
)
SELECT *
FROM primary_keys
LEFT JOIN offered USING (table_name)
LEFT JOIN loaded USING (table_name, row_id)
