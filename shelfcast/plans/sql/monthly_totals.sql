-- uses: aliased_sales
-- The mean is rounded in whole-number arithmetic, so that exact halves are recognised.
WITH sums AS (
    SELECT
        year_month_date,
        shop_id,
        item_id,
        count(*) AS sale_rows,
        sum((item_price::DECIMAL(28, 8) * 100000000)::HUGEINT) AS price,
        sum(item_cnt_day::DECIMAL(28, 8)) AS units
    FROM aliased_sales
    GROUP BY ALL
)
SELECT
    * EXCLUDE (price, units),
    sign(price) * ((abs(price) + sale_rows * 500000) // (sale_rows * 1000000)) / 100 AS avg_price,
    round(units, 2)::DOUBLE AS monthly_items
FROM sums
