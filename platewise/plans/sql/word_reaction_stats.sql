SELECT word,
    count(DISTINCT (restaurant_name, date)) AS menu_days,
    count(id) AS total_reviews,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    positive_reviews / nullif(total_reviews, 0) AS like_share
FROM (SELECT DISTINCT word, restaurant_name, menu_date AS date FROM menu_words)
LEFT JOIN dated_reviews USING (restaurant_name, date)
GROUP BY word
