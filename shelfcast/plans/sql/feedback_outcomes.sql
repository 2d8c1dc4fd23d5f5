-- Without the report ids and times that storing generates.
SELECT DISTINCT
    *,
    CASE
        WHEN coalesce(description, '') = '' THEN 'no_description'
        WHEN issue_type IS NULL OR severity IS NULL OR region IS NULL THEN 'missing_field'
        WHEN length(description) > 500 OR length(issue_type) > 200
            OR length(severity) > 100 OR length(region) > 100 THEN 'too_long'
        WHEN item_id IS NOT NULL
            AND item_id NOT IN (SELECT item_id FROM items_raw) THEN 'unknown_item'
        WHEN category_id IS NOT NULL
            AND category_id NOT IN (SELECT item_category_id FROM item_categories_raw)
            THEN 'unknown_category'
        ELSE 'stored'
    END AS outcome
FROM feedback
