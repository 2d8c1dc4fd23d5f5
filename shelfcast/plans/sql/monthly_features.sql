-- uses: monthly_sales, lag_features, group_averages
SELECT *
FROM monthly_sales
JOIN lag_features USING (year_month_date, shop_id, item_id, monthly_items)
JOIN group_averages USING (year_month_date, shop_id, item_id)
WHERE monthly_items >= 0
