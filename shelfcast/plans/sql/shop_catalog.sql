-- uses: valid_sales
WITH totals AS (
    SELECT shop_id, sum(item_cnt_day) AS units FROM valid_sales GROUP BY shop_id
), ranked AS (
    SELECT *, quantile_cont(units, [0.25, 0.5, 0.75, 0.9]) OVER () AS breaks FROM totals
), named AS (
    SELECT
        shop_id::VARCHAR AS shop_id,
        shop_name,
        nullif(regexp_extract(shop_name, '(St\.[\pZ\t-\r\x85])?[A-Z][a-z]+'), '') AS town
    FROM shops_raw
), located AS (
    SELECT shop_id, shop_name, coalesce(to_label, town) AS region
    FROM named
    LEFT JOIN label_rules ON rule_set = 'region' AND from_label = town
)
SELECT
    shop_id,
    shop_name,
    region,
    coalesce(to_label, 'Other') AS macro_region,
    CASE
        WHEN units <= breaks[1] THEN 'Low'
        WHEN units <= breaks[2] THEN 'Medium-low'
        WHEN units <= breaks[3] THEN 'Medium'
        WHEN units <= breaks[4] THEN 'High'
        WHEN units IS NOT NULL THEN 'Premium'
    END AS segment
FROM located
LEFT JOIN label_rules ON rule_set = 'macro_region' AND from_label = region
LEFT JOIN ranked USING (shop_id)
