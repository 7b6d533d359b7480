WITH scored AS (
    SELECT restaurant_name, word, frequency,
        count(*) OVER (PARTITION BY word) AS restaurant_count,
        count(DISTINCT restaurant_name) OVER () AS restaurants,
        frequency * ln(restaurants / restaurant_count) AS score
    FROM word_counts
)
SELECT restaurant_name,
    row_number() OVER (PARTITION BY restaurant_name ORDER BY round(score, 6) DESC, word)::INTEGER
        AS word_rank,
    word, frequency, restaurant_count, score
FROM scored
WHERE restaurant_count < restaurants
QUALIFY word_rank <= 50
