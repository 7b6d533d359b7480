WITH source_menus AS (
    SELECT restaurant_name,
        regexp_replace(menu_raw, 'http[^\t-\r\x{85}\p{Z}]+', '', 'g') AS without_links,
        regexp_replace(without_links, '[\t-\r\x{85}\p{Z}]*\([^)]*\)', ' ', 'g') AS without_notes,
        lower(regexp_replace(without_notes, '[^a-zA-ZäÄöÖåÅ\p{Nd}]', ' ', 'g')) AS clean_text
    FROM menus
    WHERE COLUMNS(*) IS NOT NULL AND menu_raw <> ''
        AND NOT contains(menu_raw, 'SULJETTU')
        AND NOT contains(menu_raw, 'Lounaslistaa ei löytynyt tälle päivälle')
),
counted AS (
    SELECT restaurant_name, lower(coalesce(lemma, token)) AS base_form, count(*) AS frequency
    FROM (SELECT restaurant_name, unnest(string_split(clean_text, ' ')) AS token FROM source_menus)
    LEFT JOIN word_forms ON form = token
    WHERE NOT regexp_full_match(token, '\p{Nd}*') AND token NOT IN (SELECT word FROM stop_words)
        AND trim(base_form, ' ') <> ''
        AND base_form NOT IN ('sulo', 'brgr', 'burger', 'salaattipöytä')
    GROUP BY ALL
)
SELECT restaurant_name, menu_count,
    coalesce(sum(frequency), 0)::BIGINT AS total_words,
    count(base_form) AS vocabulary_size,
    list(base_form ORDER BY frequency DESC, base_form)[:least(vocabulary_size, 50)] AS top_words
FROM (SELECT restaurant_name, count(*) AS menu_count FROM source_menus GROUP BY ALL)
LEFT JOIN counted USING (restaurant_name)
GROUP BY restaurant_name, menu_count
