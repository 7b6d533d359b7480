SELECT restaurant_name, folded_name,
    first_value(restaurant_name) OVER (
        PARTITION BY folded_name ORDER BY row_count DESC, restaurant_name
    ) AS usual_name,
    row_count
FROM (
    SELECT restaurant_name, count(*) AS row_count,
        trim(regexp_replace(lower(restaurant_name), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')
            AS folded_name
    FROM (FROM menus_bronze UNION ALL BY NAME FROM user_reviews_bronze)
    WHERE restaurant_name IS NOT NULL
    GROUP BY restaurant_name
)
