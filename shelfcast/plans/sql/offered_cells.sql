-- uses: category_catalog, shop_catalog, item_catalog
-- Every value offered for serving as text, by table and distinct row, with the rules it breaks.
WITH numbered AS (
    SELECT 'categories' AS table_name, count(*) AS copies, to_json(t) AS content
    FROM (
        SELECT * EXCLUDE (item_category_name) RENAME (item_category_id AS category_id)
        FROM category_catalog
    ) AS t
    GROUP BY ALL
    UNION ALL SELECT 'shops', count(*), to_json(t) FROM shop_catalog AS t GROUP BY ALL
    UNION ALL
    SELECT 'items', count(*), to_json(t)
    FROM (SELECT * RENAME (item_category_id AS category_id) FROM item_catalog) AS t
    GROUP BY ALL
    UNION ALL SELECT 'predictions', count(*), to_json(t) FROM past_predictions AS t GROUP BY ALL
    UNION ALL SELECT 'feedback', count(*), to_json(t) FROM feedback AS t GROUP BY ALL
    UNION ALL
    SELECT 'model_evaluation', count(*), to_json(t) FROM past_evaluations AS t GROUP BY ALL
    UNION ALL SELECT 'system_events', count(*), to_json(t) FROM system_events AS t GROUP BY ALL
), cells AS (
    SELECT table_name, copies, md5(content) AS row_id, column_name, content ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM numbered)
)
SELECT
    *,
    cell IS NULL AND CASE table_name
        WHEN 'predictions' THEN column_name IN ('id', 'item_id', 'shop_id', 'region')
        WHEN 'feedback' THEN column_name IN ('event_id', 'issue_type', 'severity', 'region')
        WHEN 'model_evaluation'
            THEN column_name IN ('id', 'category_id', 'model_id', 'mape', 'mse', 'mae')
        WHEN 'system_events'
            THEN column_name IN ('sys_event_id', 'datetime', 'model_id', 'duration_ms')
        ELSE true
    END AS is_missing,
    coalesce(length(cell) > CASE
        WHEN column_name IN ('event_id', 'sys_event_id', 'shop_id', 'item_id', 'category_id')
            THEN 10
        WHEN column_name = 'event_type' THEN 50
        WHEN column_name = 'issue_type' THEN 200
        WHEN column_name = 'model_id' AND table_name = 'model_evaluation' THEN 200
        WHEN column_name = 'description' THEN 500
        WHEN column_name NOT IN ('status', 'message', 'id') THEN 100
    END, false) AS is_too_long
FROM cells
