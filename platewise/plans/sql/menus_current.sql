SELECT * FROM logged_menus
WHERE id IS NOT NULL AND menu_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY menu_timestamp DESC, menu_date DESC NULLS LAST,
        restaurant_name DESC NULLS LAST, menu_raw DESC NULLS LAST
) = 1
