-- Every raw sales row with its parsed day and its first defect, if any.
SELECT
    *,
    CASE
        WHEN day IS NULL THEN 'bad_date'
        WHEN shop_id IS NULL OR item_id IS NULL THEN 'missing_id'
        WHEN NOT coalesce(isfinite(item_price) AND isfinite(item_cnt_day), false) THEN 'bad_number'
    END AS defect
FROM (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                AND right(date, 4) <> '0000'
            THEN try_strptime(date, '%d.%m.%Y')::DATE
        END AS day
    FROM sales_raw
)
