WITH stems AS (
    SELECT *, regexp_replace(token, '^(.{3,})(lla|llä|ssa|ssä|sta|stä|n|t)$', '\1') AS stem
    FROM cleaned_tokens
),
lists AS (
    SELECT menu_number, list(stem ORDER BY place) AS stems
    FROM stems
    WHERE stem NOT IN ('sulo', 'brgr', 'burger', 'salaattipöytä')
    GROUP BY menu_number
)
SELECT id, menu_date, restaurant_name, menu_timestamp, coalesce(stems, []) AS menus_tokenized
FROM cleaned_menus LEFT JOIN lists USING (menu_number)
WHERE is_loaded
