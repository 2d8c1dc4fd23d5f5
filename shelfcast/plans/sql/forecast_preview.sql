-- uses: current_forecasts
SELECT
    (row_number() OVER (ORDER BY f.date, id))::INT AS position,
    item_id,
    shop_id,
    category_id,
    region AS region_id,
    strftime(f.date, '%Y-%m-%d') AS date,
    strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d') AS run_date,
    round_even(if(isfinite(f.value), f.value, NULL), 0)::BIGINT AS value,
    count(*) OVER () AS total_rows
FROM current_forecasts AS f
ORDER BY position
LIMIT 50
