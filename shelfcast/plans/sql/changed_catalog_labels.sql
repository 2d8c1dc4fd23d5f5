-- uses: valid_sales, item_catalog, shop_catalog
WITH old_sales AS (
    SELECT * FROM valid_sales WHERE uploaded_at < TIMESTAMPTZ '2015-11-01 00:00:00+00'
), ages AS (
    SELECT item_id, (SELECT max(date) FROM old_sales) - min(date) AS days
    FROM old_sales
    GROUP BY item_id
), volumes AS (
    SELECT *, quantile_cont(units, [0.25, 0.5, 0.75, 0.9]) OVER () AS breaks
    FROM (SELECT shop_id, sum(item_cnt_day) AS units FROM old_sales GROUP BY shop_id)
), relabelled (entity, entity_id, old_label, new_label) AS (
    SELECT
        'item',
        item_id,
        CASE
            WHEN days >= 548 THEN '1.5+ years'
            WHEN days >= 366 THEN '1–1.5 years'
            WHEN days >= 183 THEN '0.5–1 year'
            WHEN days IS NOT NULL THEN '< 0.5 year'
            ELSE 'no_sales'
        END,
        item_age
    FROM item_catalog
    LEFT JOIN ages USING (item_id)
    UNION ALL
    SELECT
        'shop',
        shop_id,
        CASE
            WHEN units <= breaks[1] THEN 'Low'
            WHEN units <= breaks[2] THEN 'Medium-low'
            WHEN units <= breaks[3] THEN 'Medium'
            WHEN units <= breaks[4] THEN 'High'
            WHEN units IS NOT NULL THEN 'Premium'
        END,
        segment
    FROM shop_catalog
    LEFT JOIN volumes USING (shop_id)
)
SELECT * FROM relabelled WHERE old_label IS DISTINCT FROM new_label
