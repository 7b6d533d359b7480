SELECT restaurant_name, created_at::DATE AS date, year(created_at)::INTEGER AS year,
    month(created_at)::INTEGER AS month, day(created_at)::INTEGER AS day,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    count(*) AS total_reviews
FROM current_reviews_after_load
GROUP BY ALL
