WITH named AS (
    SELECT
        *,
        lower(rtrim(ltrim(regexp_replace(item_name, '[ \t\r\n]+', ' ', 'g'), ' !*'), ' ')) AS plain
    FROM items_raw
)
SELECT
    item_id,
    (min(item_id::VARCHAR) OVER product)::BIGINT AS suggested_id,
    count(*) OVER product AS group_size,
    item_id IN (SELECT item_id FROM item_aliases) AS has_alias
FROM named
WHERE plain <> ''
WINDOW product AS (PARTITION BY plain, item_category_id)
QUALIFY group_size > 1
