-- uses: current_forecasts
SELECT *, (row_number() OVER (ORDER BY value DESC, category_id))::INT AS position
FROM (
    SELECT category_id, round(coalesce(sum(value) FILTER (isfinite(value)), 0), 4) AS value
    FROM current_forecasts
    WHERE category_id IS NOT NULL
    GROUP BY category_id
)
