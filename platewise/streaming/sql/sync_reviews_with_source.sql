WITH overruling AS (
    SELECT * FROM user_reactions
    WHERE COLUMNS(*) IS NOT NULL AND reaction_type IN ('like', 'neutral', 'dislike')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY (created_at, message_id, user_id, reaction_type, restaurant_name) DESC
    ) = 1
    EXCEPT
    SELECT * FROM current_reviews
)
SELECT *, if(id IN (SELECT id FROM current_reviews), 'update', 'insert') AS change_type
FROM overruling
UNION ALL
SELECT *, 'delete' FROM current_reviews ANTI JOIN user_reactions USING (id)
