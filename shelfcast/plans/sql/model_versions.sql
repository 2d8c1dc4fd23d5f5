WITH models AS (
    SELECT
        model_id,
        max(last_retrain_date) AS retrained_at,
        avg(mape) FILTER (isfinite(mape)) AS mape
    FROM past_evaluations
    WHERE model_id IS NOT NULL
    GROUP BY model_id
), judged AS (
    SELECT
        model_id,
        (row_number() OVER (ORDER BY retrained_at NULLS FIRST, model_id))::INT AS version,
        retrained_at,
        mape,
        if(mape < 60, 'approved', 'rejected') AS status
    FROM models
)
SELECT
    *,
    (
        SELECT arg_max(model_id, version)
        FROM judged AS earlier
        WHERE earlier.status = 'approved' AND earlier.version <= judged.version
    ) AS current_model_id
FROM judged
