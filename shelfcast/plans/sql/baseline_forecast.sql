-- uses: requested_keys, lag_features
WITH history AS (
    SELECT * FROM lag_features WHERE monthly_items >= 0
), levels AS (
    SELECT shop_id, item_id, arg_max(rolling_mean_3, year_month_date) AS mean
    FROM history
    GROUP BY ALL
), forecasts AS (
    SELECT
        id,
        shop_id,
        item_id,
        greatest(coalesce(mean, 0), 0) AS units,
        (
            SELECT sqrt(avg((rolling_mean_3 - monthly_items) ^ 2))
            FROM history
            WHERE year_month_date > DATE '2015-09-01'
        ) AS rmse,
        (SELECT coalesce(max(year_month_date), current_date) FROM history) AS latest
    FROM requested_keys
    LEFT JOIN levels USING (shop_id, item_id)
)
SELECT
    id,
    shop_id,
    item_id,
    last_day(latest) + 1 AS date,
    round_even(units, 4) AS value,
    round_even(units + coalesce(rmse, units * 0.15), 4) AS value_upper,
    round_even(greatest(units - coalesce(rmse, units * 0.15), 0), 4) AS value_lower
FROM forecasts
