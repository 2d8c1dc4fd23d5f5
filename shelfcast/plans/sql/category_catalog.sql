WITH cut AS (
    SELECT *, string_split(item_category_name, ' - ') AS pieces FROM item_categories_raw
), renamed AS (
    SELECT cut.*, coalesce(to_label, pieces[1]) AS main_category
    FROM cut
    LEFT JOIN label_rules ON rule_set = 'main_category' AND from_label = pieces[1]
)
SELECT
    item_category_id::VARCHAR AS item_category_id,
    item_category_name,
    main_category,
    coalesce(g.to_label, main_category) AS general_category,
    coalesce(pieces[2], 'other') AS sub_category,
    coalesce(d.to_label, 'other') AS device
FROM renamed
LEFT JOIN label_rules AS g ON g.rule_set = 'general_category' AND g.from_label = main_category
LEFT JOIN label_rules AS d ON d.rule_set = 'device' AND d.from_label = pieces[2]
