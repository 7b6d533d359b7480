WITH usual_names AS (
    SELECT message_id, restaurant_name AS usual_name
    FROM valid_reviews
    GROUP BY message_id, restaurant_name
    QUALIFY row_number() OVER (
        PARTITION BY message_id ORDER BY count(DISTINCT id) DESC, restaurant_name
    ) = 1
),
repaired AS (
    SELECT id, user_id, message_id, lower(trim(reaction_type, ' ')) AS reaction_type, created_at,
        coalesce(restaurant_name, usual_name) AS restaurant_name
    FROM user_reviews_bronze LEFT JOIN usual_names USING (message_id)
),
changed AS (
    SELECT * FROM repaired
    WHERE COLUMNS(*) IS NOT NULL AND reaction_type IN ('like', 'neutral', 'dislike')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY (created_at, message_id, user_id, reaction_type, restaurant_name) DESC
    ) = 1
    EXCEPT
    SELECT id, user_id, message_id, reaction_type, created_at, restaurant_name FROM current_reviews
)
SELECT changed.*,
    if(displaced.id IS NULL, 'insert', 'update') AS change_type,
    displaced.reaction_type AS old_reaction_type
FROM changed LEFT JOIN current_reviews AS displaced ON displaced.id = changed.id
