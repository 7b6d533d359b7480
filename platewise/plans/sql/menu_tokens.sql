SELECT id, menu_date, menu_raw, restaurant_name, menu_timestamp, words AS menus_tokenized
FROM worded_menus
