SELECT * EXCLUDE (status) FROM logged_menus WHERE status = 'open' AND COLUMNS(*) IS NOT NULL
