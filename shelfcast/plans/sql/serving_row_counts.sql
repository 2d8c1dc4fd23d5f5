-- uses: judged_offers
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS offered_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
    count(row_id) - count(is_loaded) AS rejected_rows,
    count(is_loaded) AS loaded_rows
FROM judged_offers
GROUP BY table_name
