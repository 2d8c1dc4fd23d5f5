-- uses: aliased_sales, lag_features
WITH uploads AS (
    SELECT
        year_month_date,
        shop_id,
        item_id,
        bool_or(uploaded_at < TIMESTAMPTZ '2015-11-01 00:00:00+00') AS has_old,
        bool_or(uploaded_at >= TIMESTAMPTZ '2015-11-01 00:00:00+00') AS has_new
    FROM aliased_sales
    GROUP BY ALL
)
SELECT
    lag_features.*,
    CASE
        WHEN NOT has_old THEN 'inserted'
        WHEN bool_or(has_new) OVER (PARTITION BY shop_id, item_id ORDER BY year_month_date)
            THEN 'revised'
        ELSE 'kept'
    END AS action
FROM lag_features
JOIN uploads USING (year_month_date, shop_id, item_id)
