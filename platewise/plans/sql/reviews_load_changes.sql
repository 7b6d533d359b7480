SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    o.reaction_type AS old_reaction_type, n.reaction_type AS new_reaction_type,
    o.created_at AS old_created_at, n.created_at AS new_created_at,
    o.restaurant_name AS old_restaurant_name, n.restaurant_name AS new_restaurant_name
FROM (FROM current_reviews_after_load EXCEPT FROM current_reviews) n
LEFT JOIN current_reviews o ON o.id = n.id
