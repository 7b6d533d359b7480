SELECT restaurant_name, word, frequency, menu_count FROM word_counts
