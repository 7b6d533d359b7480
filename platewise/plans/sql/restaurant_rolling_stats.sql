SELECT d.restaurant_name, d.date, d.total_reviews AS day_reviews,
    sum(p.positive_reviews)::BIGINT AS positive_reviews,
    sum(p.neutral_reviews)::BIGINT AS neutral_reviews,
    sum(p.negative_reviews)::BIGINT AS negative_reviews,
    sum(p.total_reviews)::BIGINT AS total_reviews,
    sum(p.positive_reviews) / sum(p.total_reviews) AS like_share
FROM daily_counts d
JOIN daily_counts p
    ON p.restaurant_name = d.restaurant_name AND p.date BETWEEN d.date - 27 AND d.date
GROUP BY 1, 2, 3
