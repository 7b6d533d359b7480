WITH versions AS (
    SELECT id, menu_timestamp, list_distinct(arg_max(words, menu_raw)) AS words
    FROM worded_menus
    GROUP BY ALL
),
edits AS (
    SELECT *, lag(menu_timestamp) OVER saves AS previous_timestamp, lag(words) OVER saves AS earlier
    FROM versions
    WINDOW saves AS (PARTITION BY id ORDER BY menu_timestamp)
)
SELECT id, menu_timestamp, previous_timestamp,
    list_sort([w FOR w IN words IF NOT list_contains(earlier, w)]) AS added_words,
    list_sort([w FOR w IN earlier IF NOT list_contains(words, w)]) AS removed_words
FROM edits
WHERE previous_timestamp IS NOT NULL
