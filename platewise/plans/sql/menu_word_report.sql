SELECT restaurant_name, 'Most Frequent Words in Ravintola ' || display_name AS title,
    word_rank, word, frequency
FROM word_counts
WHERE word_rank <= 50
