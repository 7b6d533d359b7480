SELECT id, (row_number() OVER versions)::INTEGER AS version_number,
    user_id, message_id, reaction_type, restaurant_name,
    created_at AS valid_from,
    lead(created_at) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM review_versions
WINDOW versions AS (PARTITION BY id ORDER BY created_at)
