SELECT * FROM complete_reviews
WHERE reaction_type IN ('like', 'neutral', 'dislike', 'removed')
QUALIFY reaction_type <> 'removed' AND row_number() OVER (
    PARTITION BY id ORDER BY (created_at, message_id, user_id, reaction_type, restaurant_name) DESC
) = 1
