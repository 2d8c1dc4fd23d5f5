-- uses: aliased_sales
WITH sums AS (
    SELECT
        moment,
        shop_id,
        item_id,
        year_month_date,
        count(*) AS n,
        sum((item_price::DECIMAL(28, 8) * 100000000)::HUGEINT) AS price,
        round(sum(item_cnt_day::DECIMAL(28, 8)), 2)::DOUBLE AS monthly_items
    FROM (SELECT *, unnest(['before', 'after']) AS moment FROM aliased_sales)
    WHERE moment = 'after' OR uploaded_at < TIMESTAMPTZ '2015-11-01 00:00:00+00'
    GROUP BY ALL
), states AS (
    SELECT *, sign(price) * ((abs(price) + n * 500000) // (n * 1000000)) / 100 AS avg_price
    FROM sums
    WHERE monthly_items >= 0
    QUALIFY year_month_date = max(year_month_date) OVER (PARTITION BY moment, shop_id, item_id)
)
SELECT
    shop_id,
    item_id,
    a.year_month_date,
    a.avg_price,
    a.monthly_items,
    CASE
        WHEN b.moment IS NULL THEN 'inserted'
        WHEN a.moment IS NULL THEN 'deleted'
        WHEN a.year_month_date <> b.year_month_date OR a.avg_price <> b.avg_price
            OR a.monthly_items <> b.monthly_items THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT * FROM states WHERE moment = 'after') AS a
FULL JOIN (SELECT * FROM states WHERE moment = 'before') AS b USING (shop_id, item_id)
