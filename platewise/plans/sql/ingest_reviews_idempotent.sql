SELECT s.*
FROM user_reactions s
ANTI JOIN user_reviews_bronze b
    ON s.id IS NOT DISTINCT FROM b.id AND s.created_at IS NOT DISTINCT FROM b.created_at
QUALIFY row_number() OVER (
    PARTITION BY s.id, s.created_at
    ORDER BY s.message_id DESC NULLS LAST, s.user_id DESC NULLS LAST,
        s.reaction_type DESC NULLS LAST, s.restaurant_name DESC NULLS LAST
) = 1
