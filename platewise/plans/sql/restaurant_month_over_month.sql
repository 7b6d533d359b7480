WITH months AS (
    SELECT *, make_date(year, month, 1) AS first_day, positive_reviews / total_reviews AS like_share
    FROM period_stats
    WHERE grain = 'restaurant_month'
)
SELECT t.restaurant_name, t.year, t.month, t.total_reviews, t.like_share,
    coalesce(m.total_reviews, 0) AS previous_month_reviews, m.like_share AS previous_month_share,
    coalesce(y.total_reviews, 0) AS previous_year_reviews, y.like_share AS previous_year_share
FROM months t
LEFT JOIN months m
    ON m.restaurant_name = t.restaurant_name AND m.first_day = t.first_day - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.restaurant_name = t.restaurant_name AND y.first_day = t.first_day - INTERVAL 1 YEAR
