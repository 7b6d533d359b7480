SELECT * FROM current_reviews
