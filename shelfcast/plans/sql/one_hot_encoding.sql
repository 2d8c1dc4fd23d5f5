-- uses: monthly_sales
WITH labels AS (
    SELECT
        year_month_date,
        shop_id,
        item_id,
        unnest(range(6)) AS feature,
        unnest([printf('%02d', month), segment, macro_region, general_category, device, item_age])
            AS label
    FROM monthly_sales
    WHERE monthly_items >= 0
), slots AS (
    SELECT *, (row_number() OVER (ORDER BY feature, label NULLS LAST) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature, label FROM labels WHERE year_month_date <= DATE '2015-09-01')
)
SELECT
    year_month_date,
    shop_id,
    item_id,
    max(slot) FILTER (slots.feature = 0) AS month_slot,
    max(slot) FILTER (slots.feature = 1) AS segment_slot,
    max(slot) FILTER (slots.feature = 2) AS macro_region_slot,
    max(slot) FILTER (slots.feature = 3) AS general_category_slot,
    max(slot) FILTER (slots.feature = 4) AS device_slot,
    max(slot) FILTER (slots.feature = 5) AS item_age_slot,
    (SELECT count(*)::INT FROM slots) AS width
FROM labels
LEFT JOIN slots ON labels.feature = slots.feature AND labels.label IS NOT DISTINCT FROM slots.label
GROUP BY year_month_date, shop_id, item_id
