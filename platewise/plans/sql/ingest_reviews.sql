SELECT * FROM user_reviews_bronze
UNION ALL BY NAME
SELECT * FROM unloaded_reviews
