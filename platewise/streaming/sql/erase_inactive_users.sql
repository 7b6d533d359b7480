WITH inactive AS (
    SELECT user_id FROM (FROM user_reviews_bronze UNION ALL BY NAME FROM user_reactions)
    GROUP BY user_id
    HAVING count(*) FILTER (created_at >= TIMESTAMP '2023-01-01') = 0
),
remaining AS (
    FROM user_reviews_bronze ANTI JOIN inactive USING (user_id)
),
reloaded AS (
    FROM remaining
    UNION ALL BY NAME
    FROM user_reactions
    ANTI JOIN inactive USING (user_id)
    ANTI JOIN remaining USING (id, created_at)
),
both_states AS (
    SELECT restaurant_name, created_at, reaction_type FROM reloaded
    WHERE COLUMNS(*) IS NOT NULL AND reaction_type IN ('like', 'neutral', 'dislike')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY (created_at, message_id, user_id, reaction_type, restaurant_name) DESC
    ) = 1
    UNION ALL
    SELECT restaurant_name, created_at, 'before' FROM current_reviews
)
SELECT restaurant_name, year(created_at)::INTEGER AS year, month(created_at)::INTEGER AS month,
    count(*) FILTER (reaction_type = 'before') AS reviews_before,
    count(*) FILTER (reaction_type = 'like') AS positive_reviews,
    count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
    count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
    count(*) FILTER (reaction_type <> 'before') AS total_reviews
FROM both_states
GROUP BY ALL
