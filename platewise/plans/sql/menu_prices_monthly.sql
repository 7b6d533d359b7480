WITH cut_menus AS (
    SELECT restaurant_name, menu_date,
        regexp_extract_all(menu_raw, '[0-9]+([.,:][0-9]+)*') AS numbers,
        string_split_regex(menu_raw, '[0-9]+([.,:][0-9]+)*') AS gaps
    FROM day_menus
    WHERE status = 'open'
),
numbers AS (
    SELECT restaurant_name, menu_date, place, numbers[place] AS number,
        if(place = 1, chr(10), '') || gaps[place] AS before,
        gaps[place + 1] || if(place = len(numbers), chr(10), '0') AS after,
        regexp_full_match(number, '([01]?[0-9]|2[0-4])([.:][0-5][0-9])?') AS could_be_time
    FROM cut_menus, unnest(range(1, len(numbers) + 1)) AS places (place)
),
prices AS (
    SELECT restaurant_name, menu_date, try_cast(replace(number, ',', '.') AS DOUBLE) AS price
    FROM numbers
    WINDOW menu AS (PARTITION BY restaurant_name, menu_date ORDER BY place)
    QUALIFY CASE
        WHEN regexp_matches(after, '^\p{Zs}?(€|(?i:e|eur|euroa)[^\p{L}\p{N}])')
            THEN regexp_full_match(number, '[0-9]{1,3}([.,][0-9]{1,2})?')
        WHEN could_be_time AND (
            regexp_matches(before, '(?i)klo\p{Zs}*$')
            OR regexp_full_match(before, '\p{Zs}*[-–—]\p{Zs}*') AND lag(could_be_time) OVER menu
            OR regexp_full_match(after, '\p{Zs}*[-–—]\p{Zs}*0') AND lead(could_be_time) OVER menu
        ) THEN false
        ELSE regexp_full_match(number, '[0-9]{1,3}[.,][0-9]{2}') AND (
            ends_with(before, chr(9))
            OR regexp_matches(before, '[\n\p{Zs}]$') AND regexp_matches(after, '^\p{Zs}*[|\r\n]')
        )
    END
)
SELECT restaurant_name, year(menu_date)::INTEGER AS year, month(menu_date)::INTEGER AS month,
    count(*) AS prices,
    min(price) AS lowest_price,
    avg(price) AS mean_price,
    max(price) AS highest_price
FROM prices
GROUP BY ALL
