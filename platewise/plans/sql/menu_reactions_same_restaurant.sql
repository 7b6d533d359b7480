SELECT m.id AS menu_id, menu_date, menu_raw, m.restaurant_name, menu_timestamp,
    r.id AS review_id, user_id, message_id, reaction_type, created_at
FROM menus_bronze m
JOIN user_reviews_bronze r ON created_at::DATE = menu_date AND r.restaurant_name = m.restaurant_name
WHERE reaction_type IS NOT NULL
