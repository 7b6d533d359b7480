SELECT table_name, id, version_time, count(*) AS row_count, count(DISTINCT content) AS variants
FROM (
    SELECT 'menus_bronze', id, menu_timestamp, to_json(m) FROM menus_bronze m
    UNION ALL
    SELECT 'user_reviews_bronze', id, created_at, to_json(r) FROM user_reviews_bronze r
) AS logs (table_name, id, version_time, content)
WHERE id IS NOT NULL AND version_time IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
