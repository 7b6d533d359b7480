WITH open_days AS (
    SELECT restaurant_name, menu_date,
        flatten([
            regexp_extract_all(note, '[A-Z]+')
            FOR note IN regexp_extract_all(menu_raw, '\([A-Z, ]+\)')
        ]) AS codes
    FROM day_menus
    WHERE status = 'open'
)
SELECT restaurant_name, year(menu_date)::INTEGER AS year, month(menu_date)::INTEGER AS month,
    count(*) AS open_days,
    count(*) FILTER ('L' IN codes) AS lactose_free_days,
    count(*) FILTER ('VL' IN codes) AS low_lactose_days,
    count(*) FILTER ('M' IN codes) AS dairy_free_days,
    count(*) FILTER ('G' IN codes) AS gluten_free_days,
    count(*) FILTER ('VEG' IN codes) AS vegan_days
FROM open_days
GROUP BY ALL
