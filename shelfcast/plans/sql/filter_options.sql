WITH options AS (
    SELECT 'regions' AS dimension, region AS option_value, 0::BIGINT AS number FROM past_predictions
    UNION
    SELECT 'shops', shop_id::VARCHAR, shop_id FROM past_predictions
    UNION
    SELECT 'categories', category_id::VARCHAR, category_id FROM past_predictions
)
SELECT
    dimension,
    option_value,
    (row_number() OVER (PARTITION BY dimension ORDER BY number, option_value))::INT AS position
FROM options
WHERE option_value IS NOT NULL
