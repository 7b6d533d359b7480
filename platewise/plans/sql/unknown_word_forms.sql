SELECT token, count(*) AS frequency, count(DISTINCT restaurant_name) AS restaurant_count,
    min(menu_date) AS first_date, max(menu_date) AS last_date
FROM cleaned_tokens JOIN cleaned_menus USING (menu_number)
WHERE is_loaded AND NOT is_known
GROUP BY token
