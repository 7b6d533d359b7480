SELECT restaurant_name, min(menu_date) AS first_date, max(menu_date) AS last_date,
    count(*) AS closed_days, next_listed_date
FROM (
    SELECT *,
        min(menu_date) FILTER (status <> 'closed') OVER (
            PARTITION BY restaurant_name ORDER BY menu_date DESC
        ) AS next_listed_date
    FROM day_menus
)
WHERE status = 'closed'
GROUP BY ALL
