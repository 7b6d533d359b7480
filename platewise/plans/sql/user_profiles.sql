WITH favourites AS (
    SELECT user_id, restaurant_name AS favourite
    FROM current_reviews
    WHERE reaction_type = 'like'
    GROUP BY user_id, restaurant_name
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, restaurant_name) = 1
)
SELECT user_id,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    count(*) AS total_reviews,
    count(DISTINCT restaurant_name) AS restaurant_count,
    count(DISTINCT date) AS active_days,
    min(created_at) AS first_review_at,
    max(created_at) AS last_review_at,
    any_value(favourite) AS favourite_restaurant
FROM dated_reviews LEFT JOIN favourites USING (user_id)
GROUP BY user_id
