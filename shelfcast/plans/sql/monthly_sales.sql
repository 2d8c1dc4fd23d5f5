-- uses: monthly_totals, item_catalog, category_catalog, shop_catalog
SELECT
    year_month_date, month(year_month_date)::INT AS month, shop_id, segment, macro_region,
    item_id, general_category, device, item_age, avg_price, monthly_items
FROM monthly_totals
LEFT JOIN item_catalog USING (item_id)
LEFT JOIN category_catalog USING (item_category_id)
LEFT JOIN shop_catalog USING (shop_id)
ORDER BY shop_id, item_id, year_month_date
