-- uses: monthly_totals
SELECT
    year_month_date,
    shop_id,
    item_id,
    if(year_month_date <= DATE '2015-09-01', 'train', 'test') AS split,
    monthly_items,
    ln(1 + monthly_items) AS log_target
FROM monthly_totals
WHERE monthly_items >= 0
