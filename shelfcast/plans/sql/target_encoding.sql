-- uses: temporal_split
WITH training AS (
    SELECT * FROM temporal_split WHERE split = 'train'
), items AS (
    SELECT item_id, avg(log_target) AS mean, 1 / (1 + exp(-(count(*) - 20) / 10)) AS weight
    FROM training
    GROUP BY item_id
), shops AS (
    SELECT shop_id, avg(log_target) AS mean, 1 / (1 + exp(-(count(*) - 20) / 10)) AS weight
    FROM training
    GROUP BY shop_id
)
SELECT
    year_month_date,
    shop_id,
    item_id,
    coalesce(overall * (1 - items.weight) + items.mean * items.weight, overall) AS item_encoded,
    coalesce(overall * (1 - shops.weight) + shops.mean * shops.weight, overall) AS shop_encoded
FROM (SELECT *, (SELECT avg(log_target) FROM training) AS overall FROM temporal_split)
LEFT JOIN items USING (item_id)
LEFT JOIN shops USING (shop_id)
