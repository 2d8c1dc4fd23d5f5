-- Where each alias leads: to an id without an alias, or to the least id that reaches itself.
WITH RECURSIVE reached (item_id, other_id) AS (
    SELECT item_id, target_id FROM item_aliases
    UNION
    SELECT r.item_id, a.target_id FROM reached AS r JOIN item_aliases AS a ON r.other_id = a.item_id
)
SELECT item_id, min(other_id) AS final_id
FROM reached
WHERE other_id NOT IN (SELECT item_id FROM item_aliases)
    OR other_id IN (SELECT item_id FROM reached WHERE item_id = other_id)
GROUP BY item_id
