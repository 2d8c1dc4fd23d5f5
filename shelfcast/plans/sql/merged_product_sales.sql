-- uses: valid_sales, alias_ends
SELECT
    year_month_date,
    shop_id::BIGINT AS shop_id,
    coalesce(final_id, s.item_id::BIGINT) AS product_id,
    sum(item_cnt_day) AS monthly_items,
    count(DISTINCT s.item_id) AS source_items
FROM valid_sales AS s
LEFT JOIN alias_ends AS a ON s.item_id::BIGINT = a.item_id
GROUP BY 1, 2, 3
