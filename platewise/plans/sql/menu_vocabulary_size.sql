SELECT count(DISTINCT word) AS vocabulary_size, count(*) AS total_words,
    (SELECT count(*) FROM worded_menus) AS menu_count
FROM menu_words
