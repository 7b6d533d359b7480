SELECT restaurant_name, date, id AS menu_id, coalesce(status, 'no_menu') AS status,
    coalesce(positive_reviews, 0) AS positive_reviews,
    coalesce(neutral_reviews, 0) AS neutral_reviews,
    coalesce(negative_reviews, 0) AS negative_reviews,
    coalesce(total_reviews, 0) AS total_reviews,
    daily_counts.positive_reviews / daily_counts.total_reviews AS like_share
FROM (SELECT *, menu_date AS date FROM day_menus)
FULL JOIN daily_counts USING (restaurant_name, date)
