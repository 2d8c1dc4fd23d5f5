WITH RECURSIVE ids AS (
    SELECT item_id FROM items_raw
    UNION SELECT item_id FROM item_aliases
    UNION SELECT target_id FROM item_aliases
), one_way (a, b) AS (
    SELECT item_id, target_id FROM item_aliases
    UNION
    SELECT item_id, min(item_id) OVER (PARTITION BY item_name, item_category_id)
    FROM items_raw
    WHERE item_name <> ''
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reached (item_id, other_id) AS (
    SELECT item_id, item_id FROM ids
    UNION
    SELECT item_id, b FROM reached JOIN links ON other_id = a
)
SELECT
    item_id,
    coalesce(
        min(other_id::VARCHAR) FILTER (other_id IN (SELECT item_id FROM items_raw)),
        min(other_id::VARCHAR)
    )::BIGINT AS canonical_id,
    count(*) AS group_size
FROM reached
GROUP BY item_id
