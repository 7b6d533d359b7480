SELECT * FROM (
    SELECT d.restaurant_name, d.date, d.total_reviews, d.negative_reviews,
        (sum(p.negative_reviews) + 1) / (sum(p.total_reviews) + 2) AS usual_share,
        (d.negative_reviews - d.total_reviews * usual_share)
            / sqrt(d.total_reviews * usual_share * (1 - usual_share)) AS deviations
    FROM daily_counts d
    JOIN daily_counts p
        ON p.restaurant_name = d.restaurant_name AND p.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY 1, 2, 3, 4
)
WHERE negative_reviews >= 5 AND round(deviations, 6) >= 3
