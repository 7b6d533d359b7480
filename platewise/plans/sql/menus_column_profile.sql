WITH declared (column_name, data_type) AS (
    VALUES ('id', 'bigint'), ('menu_date', 'date'), ('menu_raw', 'string'),
        ('restaurant_name', 'string'), ('menu_timestamp', 'timestamp_ntz')
),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY menu_number) AS filled_columns
    FROM (SELECT row_number() OVER () AS menu_number, COLUMNS(*)::VARCHAR FROM logged_menus)
    UNPIVOT (cell FOR column_name IN (id, menu_date, menu_raw, restaurant_name, menu_timestamp))
)
SELECT column_name, data_type,
    count(cell) AS non_null_all,
    count(cell) FILTER (status = 'open') AS non_null_listed,
    count(cell) FILTER (status = 'open' AND filled_columns = 5) AS non_null_open
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY ALL
