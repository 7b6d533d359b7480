SELECT * FROM valid_reviews
