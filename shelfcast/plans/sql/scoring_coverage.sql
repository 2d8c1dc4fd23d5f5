-- uses: requested_keys, last_history, item_catalog, shop_catalog
WITH judged AS (
    SELECT
        s.macro_region,
        CASE
            WHEN k.shop_id IS NULL OR k.item_id IS NULL THEN 'missing_id'
            WHEN s.shop_id IS NULL THEN 'unknown_shop'
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN h.year_month_date = (SELECT max(year_month_date) FROM last_history) THEN 'fresh'
            WHEN h.year_month_date IS NOT NULL THEN 'stale'
            WHEN i.item_age = 'no_sales' THEN 'new_item'
            ELSE 'new_pair'
        END AS status
    FROM requested_keys AS k
    LEFT JOIN shop_catalog AS s ON k.shop_id = s.shop_id
    LEFT JOIN item_catalog AS i ON k.item_id = i.item_id
    LEFT JOIN last_history AS h ON k.shop_id = h.shop_id AND k.item_id = h.item_id
)
SELECT
    macro_region,
    status,
    count(*) AS key_count,
    count(*) / sum(count(*)) OVER (PARTITION BY macro_region) AS share
FROM judged
GROUP BY macro_region, status
