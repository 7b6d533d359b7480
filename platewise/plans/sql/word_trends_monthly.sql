WITH months AS (
    SELECT word, date_trunc('month', menu_date) AS first_day,
        count(*) AS frequency, count(DISTINCT restaurant_name) AS restaurant_count
    FROM menu_words
    GROUP BY ALL
)
SELECT t.word, year(t.first_day)::INTEGER AS year, month(t.first_day)::INTEGER AS month,
    t.frequency, t.restaurant_count,
    t.frequency / sum(t.frequency) OVER (PARTITION BY t.first_day) AS word_share,
    coalesce(p.frequency, 0) AS previous_frequency,
    t.first_day = min(t.first_day) OVER (PARTITION BY t.word) AS is_new
FROM months t
LEFT JOIN months p ON p.word = t.word AND p.first_day = t.first_day - INTERVAL 1 MONTH
