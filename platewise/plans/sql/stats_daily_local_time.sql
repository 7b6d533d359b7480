SELECT restaurant_name,
    (created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Helsinki')::DATE AS local_date,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    count(*) AS total_reviews
FROM current_reviews
GROUP BY ALL
