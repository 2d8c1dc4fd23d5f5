-- uses: judged_sales
WITH ranked AS (
    SELECT
        *,
        datediff('month', day, make_timestamp(epoch_us(uploaded_at))) AS delay,
        row_number() OVER (
            PARTITION BY date, date_block_num, shop_id, item_id, item_price, item_cnt_day
            ORDER BY uploaded_at
        ) AS copy_number
    FROM judged_sales
)
SELECT
    uploaded_at,
    count(*) AS row_count,
    count(*) FILTER (defect = 'bad_date') AS bad_date,
    count(*) FILTER (defect = 'missing_id') AS missing_id,
    count(*) FILTER (defect = 'bad_number') AS bad_number,
    count(*) FILTER (defect IS NULL) AS valid_rows,
    count(*) FILTER (defect IS NULL AND delay >= 2) AS late_rows,
    count(*) FILTER (defect IS NULL AND copy_number > 1) AS repeated_rows
FROM ranked
GROUP BY uploaded_at
