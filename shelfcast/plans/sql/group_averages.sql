-- uses: monthly_sales
SELECT
    year_month_date,
    shop_id,
    item_id,
    avg(monthly_items) OVER (PARTITION BY general_category, macro_region, device)
        AS group_avg_region_category,
    avg(monthly_items) OVER (PARTITION BY general_category, item_age) AS group_avg_category_age,
    avg(monthly_items) OVER (PARTITION BY segment, item_age) AS group_avg_segment_age
FROM monthly_sales
