-- uses: aliased_sales, kept_items
WITH reasons AS (
    SELECT 'unknown_shop' AS reason, shop_id::BIGINT AS entity_id, item_cnt_day
    FROM aliased_sales
    WHERE shop_id::BIGINT NOT IN (SELECT shop_id FROM shops_raw)
    UNION ALL
    SELECT
        CASE
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN s.item_id NOT IN (SELECT item_id FROM kept_items) THEN 'dropped_duplicate'
            WHEN c.item_category_id IS NULL THEN 'unknown_category'
        END,
        s.item_id::BIGINT,
        item_cnt_day
    FROM aliased_sales AS s
    LEFT JOIN items_raw AS i ON s.item_id::BIGINT = i.item_id
    LEFT JOIN item_categories_raw AS c ON i.item_category_id = c.item_category_id
)
SELECT reason, entity_id, count(*) AS sale_rows, sum(item_cnt_day) AS units
FROM reasons
WHERE reason IS NOT NULL
GROUP BY reason, entity_id
