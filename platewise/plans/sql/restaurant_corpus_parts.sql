WITH numbered AS (
    SELECT restaurant_name, words,
        row_number() OVER (
            PARTITION BY restaurant_name ORDER BY menu_date, menu_timestamp, id, menu_raw
        ) AS place
    FROM worded_menus
)
SELECT restaurant_name, part,
    coalesce(list_aggregate(words, 'string_agg', ' '), '') AS corpus, len(words) AS word_count
FROM (
    SELECT restaurant_name, (place + 99) // 100 AS part,
        flatten(list(words ORDER BY place)) AS words
    FROM numbered
    GROUP BY ALL
)
