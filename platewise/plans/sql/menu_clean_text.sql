SELECT id, menu_date, restaurant_name, menu_timestamp, clean_text FROM cleaned_menus WHERE is_loaded
