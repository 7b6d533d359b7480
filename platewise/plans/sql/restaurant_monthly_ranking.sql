SELECT year, month, restaurant_name, positive_reviews, total_reviews,
    positive_reviews / total_reviews AS like_share,
    row_number() OVER (
        PARTITION BY year, month ORDER BY like_share DESC, total_reviews DESC, restaurant_name
    )::INTEGER AS month_rank
FROM period_stats
WHERE grain = 'restaurant_month' AND total_reviews >= 10
