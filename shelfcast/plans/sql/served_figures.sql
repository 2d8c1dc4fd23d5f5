-- uses: loaded_keys
WITH current AS (
    SELECT *
    FROM past_predictions, (VALUES ('loaded'), ('updated')) AS stages (stage)
    WHERE id IN (SELECT key_value FROM loaded_keys WHERE table_name = 'predictions')
        AND (stage = 'updated' OR created_at IS NULL OR created_at < '2015-08-05')
        AND date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY stage, date, shop_id, item_id ORDER BY created_at DESC NULLS LAST, id DESC
    )
)
SELECT
    stage,
    date,
    region,
    count(*) AS forecasts,
    count(DISTINCT shop_id) AS stores_count,
    coalesce(fsum(value) FILTER (isfinite(value)), 0) AS value,
    coalesce(fsum(value_lower) FILTER (isfinite(value_lower)), 0) AS value_lower,
    coalesce(fsum(value_upper) FILTER (isfinite(value_upper)), 0) AS value_upper,
    (
        SELECT coalesce(avg(mape) FILTER (isfinite(mape)), 0)
        FROM past_evaluations
        JOIN loaded_keys ON table_name = 'model_evaluation' AND key_value = id::VARCHAR
    ) AS avg_mape
FROM current
GROUP BY stage, date, region
