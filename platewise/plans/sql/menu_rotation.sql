WITH days AS (
    SELECT restaurant_name, menu_date,
        list_sort(list_distinct(arg_max(words, (menu_timestamp, id, menu_raw)))) AS word_set
    FROM worded_menus
    GROUP BY ALL
),
gaps AS (
    SELECT restaurant_name,
        menu_date - lag(menu_date) OVER (PARTITION BY restaurant_name, word_set ORDER BY menu_date)
            AS gap
    FROM days
    WHERE len(word_set) > 0
)
SELECT restaurant_name, count(*) AS menu_days, count(gap) AS repeat_days,
    median(gap)::DOUBLE AS median_gap_days
FROM gaps
GROUP BY ALL
