SELECT restaurant_name,
    row_number() OVER (PARTITION BY restaurant_name ORDER BY count(*) DESC, word)::INTEGER
        AS word_rank,
    word,
    count(*) AS frequency,
    count(*) FILTER (NOT is_loaded) AS added_frequency
FROM (SELECT restaurant_name, is_loaded, unnest(words) AS word FROM worded_menus_after_load)
GROUP BY restaurant_name, word
QUALIFY word_rank <= 50
