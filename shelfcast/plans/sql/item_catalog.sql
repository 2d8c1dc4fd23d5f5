-- uses: kept_items, valid_sales
WITH ages AS (
    SELECT item_id, (SELECT max(date) FROM valid_sales) - min(date) AS days
    FROM valid_sales
    GROUP BY item_id
)
SELECT
    kept_items.*,
    CASE
        WHEN days / 365.25 >= 1.5 THEN '1.5+ years'
        WHEN days / 365.25 >= 1 THEN '1–1.5 years'
        WHEN days / 365.25 >= 0.5 THEN '0.5–1 year'
        WHEN days IS NOT NULL THEN '< 0.5 year'
        ELSE 'no_sales'
    END AS item_age
FROM kept_items
LEFT JOIN ages USING (item_id)
