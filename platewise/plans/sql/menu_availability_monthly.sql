SELECT restaurant_name, year(menu_date)::INTEGER AS year, month(menu_date)::INTEGER AS month,
    count(*) FILTER (status = 'open') AS open_days,
    count(*) FILTER (status = 'closed') AS closed_days,
    count(*) FILTER (status = 'not_found') AS not_found_days,
    count(*) FILTER (status = 'missing') AS missing_days,
    count(*) AS listed_days,
    open_days / listed_days AS open_share
FROM day_menus
GROUP BY 1, 2, 3
