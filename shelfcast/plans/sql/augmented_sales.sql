-- uses: aliased_sales, item_catalog, category_catalog, shop_catalog
SELECT
    aliased_sales.* EXCLUDE (uploaded_at),
    item_category_id, item_age, main_category, general_category, device,
    region, macro_region, segment
FROM aliased_sales
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN category_catalog USING (item_category_id)
LEFT JOIN shop_catalog USING (shop_id)
