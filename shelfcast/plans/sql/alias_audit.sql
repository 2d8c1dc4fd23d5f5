-- uses: valid_sales, alias_ends, kept_items
SELECT
    item_id,
    target_id,
    CASE
        WHEN final_id IN (SELECT item_id FROM item_aliases) THEN 'loop'
        WHEN target_id IN (SELECT item_id FROM item_aliases) THEN 'chain'
        WHEN target_id NOT IN (SELECT item_id FROM items_raw) THEN 'unknown_target'
        WHEN target_id::VARCHAR NOT IN (SELECT item_id FROM kept_items) THEN 'dropped_target'
    END AS fault,
    final_id,
    coalesce(sold, 0) AS sale_rows
FROM item_aliases
JOIN alias_ends USING (item_id)
LEFT JOIN (
    SELECT item_id::BIGINT AS item_id, count(*) AS sold FROM valid_sales GROUP BY ALL
) USING (item_id)
WHERE target_id IN (SELECT item_id FROM item_aliases)
    OR target_id::VARCHAR NOT IN (SELECT item_id FROM kept_items)
