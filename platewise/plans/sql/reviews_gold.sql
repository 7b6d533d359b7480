SELECT id, user_id, message_id, reaction_type, restaurant_name, created_at, year, month, day
FROM dated_reviews
