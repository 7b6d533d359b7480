SELECT restaurant_name,
    coalesce(list_aggregate(words, 'string_agg', ' '), '') AS corpus, len(words) AS word_count
FROM (
    SELECT restaurant_name,
        flatten(list(words ORDER BY menu_date, menu_timestamp, id, menu_raw)) AS words
    FROM worded_menus
    GROUP BY ALL
)
