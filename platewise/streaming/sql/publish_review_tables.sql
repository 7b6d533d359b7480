WITH loaded AS (
    FROM valid_reviews
    UNION ALL BY NAME
    FROM unloaded_reviews
    WHERE COLUMNS(*) IS NOT NULL AND reaction_type IN ('like', 'neutral', 'dislike')
),
sizes AS (
    SELECT year(created_at)::INTEGER AS year,
        count(*) AS reviews_silver,
        count(*) AS reviews_gold,
        count(DISTINCT (restaurant_name, created_at::DATE)) AS stats_daily,
        count(DISTINCT (restaurant_name, month(created_at))) AS stats_restaurant_monthly,
        count(DISTINCT restaurant_name) AS stats_restaurant_yearly,
        count(DISTINCT month(created_at)) AS stats_total_monthly,
        1::BIGINT AS stats_total_yearly,
        count(*) FILTER (reaction_type = 'like') AS positive_reviews,
        count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
        count(*) FILTER (reaction_type = 'dislike') AS negative_reviews
    FROM current_reviews_after_load
    GROUP BY ALL
)
SELECT 'reviews_bronze_clean' AS table_name, year(created_at)::INTEGER AS year,
    count(*) AS row_count,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews
FROM loaded
GROUP BY year
UNION ALL BY NAME
FROM sizes UNPIVOT (row_count FOR table_name IN (
    reviews_silver, reviews_gold, stats_daily, stats_restaurant_monthly, stats_restaurant_yearly,
    stats_total_monthly, stats_total_yearly
))
