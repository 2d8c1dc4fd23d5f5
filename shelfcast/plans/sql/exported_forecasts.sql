-- uses: current_forecasts
SELECT * RENAME (region AS region_id, created_at AS run_date) FROM current_forecasts
