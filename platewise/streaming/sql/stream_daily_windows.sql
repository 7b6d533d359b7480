SELECT restaurant_name,
    created_at::DATE::TIMESTAMP AS window_start,
    (created_at::DATE + 1)::TIMESTAMP AS window_end,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    count(*) AS total_reviews
FROM valid_reviews
GROUP BY ALL
