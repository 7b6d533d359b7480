SELECT m.restaurant_name, menu_date, m.id AS menu_id, menu_timestamp,
    r.id AS review_id, user_id, reaction_type, created_at
FROM (FROM logged_menus WHERE status = 'open' AND COLUMNS(*) IS NOT NULL) m
JOIN valid_reviews r ON r.restaurant_name = m.restaurant_name AND created_at::DATE = menu_date
