-- uses: exported_forecasts
SELECT * FROM exported_forecasts WHERE region_id IN ('Capital Area', 'South Coast') ORDER BY date
