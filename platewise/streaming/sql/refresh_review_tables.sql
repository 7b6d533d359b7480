WITH sizes (table_name, row_count) AS (
    SELECT 'reviews_silver', count(*) FROM current_reviews
    UNION ALL
    SELECT 'reviews_gold', count(*) FROM dated_reviews
    UNION ALL
    SELECT 'stats_daily', count(*) FROM daily_counts
    UNION ALL
    SELECT 'stats_restaurant_monthly', count(*) FROM period_stats WHERE grain = 'restaurant_month'
    UNION ALL
    SELECT 'stats_restaurant_yearly', count(*) FROM period_stats WHERE grain = 'restaurant_year'
    UNION ALL
    SELECT 'stats_total_monthly', count(*) FROM period_stats WHERE grain = 'total_month'
    UNION ALL
    SELECT 'stats_total_yearly', count(*) FROM period_stats WHERE grain = 'total_year'
)
SELECT 'reviews_bronze_clean' AS table_name, count(*) AS row_count,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews
FROM valid_reviews
UNION ALL
SELECT table_name, row_count,
    (SELECT count(*) FROM current_reviews WHERE reaction_type = 'like'),
    (SELECT count(*) FROM current_reviews WHERE reaction_type = 'neutral'),
    (SELECT count(*) FROM current_reviews WHERE reaction_type = 'dislike')
FROM sizes
