-- uses: requested_keys, last_history, item_catalog, category_catalog, shop_catalog
SELECT
    id, shop_id, item_id, 11 AS month, item_category_id, i.item_age,
    c.general_category, c.device, s.macro_region, s.segment,
    coalesce(avg_price, avg(avg_price) OVER (PARTITION BY c.general_category)) AS avg_price,
    coalesce(COLUMNS('_lag_|^rolling_|^trend_|^group_avg_'), 0)
FROM requested_keys
LEFT JOIN item_catalog AS i USING (item_id)
LEFT JOIN category_catalog AS c USING (item_category_id)
LEFT JOIN shop_catalog AS s USING (shop_id)
LEFT JOIN last_history USING (shop_id, item_id)
