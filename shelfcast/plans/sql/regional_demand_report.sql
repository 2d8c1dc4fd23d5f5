-- uses: augmented_sales
WITH report AS (
    SELECT
        year_month_date,
        macro_region,
        general_category,
        sum(item_cnt_day) AS units,
        sum(greatest(-item_cnt_day, 0)) AS returned_units,
        sum(item_price * item_cnt_day) AS revenue,
        count(DISTINCT shop_id) AS shop_count,
        count(DISTINCT item_id) AS item_count
    FROM augmented_sales
    GROUP BY ALL
)
SELECT report.*, earlier.units AS units_year_before
FROM report
LEFT JOIN report AS earlier
    ON earlier.year_month_date = report.year_month_date - INTERVAL 12 MONTH
    AND earlier.macro_region IS NOT DISTINCT FROM report.macro_region
    AND earlier.general_category IS NOT DISTINCT FROM report.general_category
