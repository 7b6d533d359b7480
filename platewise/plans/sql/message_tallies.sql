SELECT message_id, restaurant_name,
    count(*) FILTER (is_vote AND reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (is_vote AND reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (is_vote AND reaction_type = 'dislike') AS negative_reviews,
    count(*) FILTER (is_vote) AS total_reviews,
    count(*) FILTER (NOT is_vote) AS surplus_reviews
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY message_id, restaurant_name, user_id ORDER BY created_at DESC, id DESC
        ) = 1 AS is_vote
    FROM current_reviews
)
GROUP BY ALL
