WITH items AS (
    SELECT * FROM (SELECT DISTINCT menu_number, word FROM menu_words)
    QUALIFY count(*) OVER (PARTITION BY word) >= 20
),
pairs AS (
    SELECT menu_number, a.word || ' ' || b.word AS word_set, b.word AS last_word
    FROM items a JOIN items b USING (menu_number)
    WHERE a.word < b.word
),
combinations AS (
    SELECT word_set, 2 AS set_size FROM pairs
    UNION ALL
    SELECT word_set || ' ' || word, 3
    FROM pairs JOIN items USING (menu_number) WHERE last_word < word
)
SELECT word_set, set_size, count(*) AS menu_count,
    count(*) / (SELECT count(*) FROM worded_menus) AS support
FROM combinations
GROUP BY word_set, set_size
HAVING count(*) >= 20 AND count(*) * 200 >= (SELECT count(*) FROM worded_menus)
