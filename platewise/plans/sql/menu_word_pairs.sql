SELECT first_word, second_word, frequency,
    frequency * sum(frequency) OVER ()
        / sum(frequency) OVER (PARTITION BY first_word)
        / sum(frequency) OVER (PARTITION BY second_word) AS lift
FROM (
    SELECT first_word, second_word, count(*) AS frequency
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM worded_menus)
    WHERE second_word IS NOT NULL
    GROUP BY ALL
)
QUALIFY frequency >= 5
