SELECT restaurant_name, word, count(*) AS frequency,
    min(menu_date) AS first_date, max(menu_date) AS last_date
FROM menu_words
GROUP BY ALL
