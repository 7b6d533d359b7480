SELECT restaurant_name, 'Ravintola ' || display_name AS title, word, frequency,
    frequency / max(frequency) OVER (PARTITION BY restaurant_name) AS weight
FROM word_counts
WHERE word_rank <= 200
