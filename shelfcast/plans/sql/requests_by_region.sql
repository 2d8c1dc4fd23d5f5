-- uses: shop_catalog, monthly_features, requested_keys
WITH by_shop AS (
    SELECT
        macro_region,
        (SELECT sum(monthly_items) FROM monthly_features AS m WHERE m.shop_id = s.shop_id) AS units,
        (SELECT count(*) FROM requested_keys AS k WHERE k.shop_id = s.shop_id) AS requested,
        (
            SELECT count(*)
            FROM requested_keys AS k
            SEMI JOIN monthly_features USING (shop_id, item_id)
            WHERE k.shop_id = s.shop_id
        ) AS with_history
    FROM shop_catalog AS s
)
SELECT
    macro_region,
    count(*) AS shops,
    coalesce(sum(units), 0) AS units_sold,
    sum(requested)::BIGINT AS requested_keys,
    sum(with_history)::BIGINT AS keys_with_history
FROM by_shop
GROUP BY macro_region
