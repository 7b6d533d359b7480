SELECT r.id AS review_id, r.restaurant_name, reaction_type, created_at,
    m.id AS menu_id, menu_timestamp, coalesce(status, 'no_menu') AS status
FROM dated_reviews r
LEFT JOIN logged_menus m
    ON m.restaurant_name = r.restaurant_name AND menu_date = date AND menu_timestamp <= created_at
QUALIFY row_number() OVER (
    PARTITION BY r.id ORDER BY menu_timestamp DESC, m.id DESC NULLS LAST, menu_raw DESC NULLS LAST
) = 1
