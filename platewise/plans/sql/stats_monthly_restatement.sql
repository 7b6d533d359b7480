WITH months AS (SELECT DISTINCT date_trunc('month', created_at) AS first_day FROM valid_reviews),
closing_states AS (
    SELECT * FROM months JOIN review_versions ON created_at < first_day + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY first_day, id ORDER BY created_at DESC) = 1
),
at_close AS (
    SELECT restaurant_name, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
        count(*) AS total_at_close,
        count(*) FILTER (reaction_type = 'like') AS positive_at_close
    FROM closing_states
    WHERE created_at >= first_day
    GROUP BY ALL
)
SELECT at_close.*,
    coalesce(total_reviews, 0) AS total_now,
    coalesce(positive_reviews, 0) AS positive_now
FROM at_close LEFT JOIN period_stats USING (restaurant_name, year, month)
