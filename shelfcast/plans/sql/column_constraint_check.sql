-- uses: offered_cells
SELECT
    table_name,
    column_name,
    if(is_missing, 'not_null', 'max_length') AS rule,
    sum(copies)::BIGINT AS row_count
FROM offered_cells
WHERE is_missing OR is_too_long
GROUP BY ALL
