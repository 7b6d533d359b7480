SELECT id, menu_date, restaurant_name, menu_timestamp,
    [piece FOR piece IN pieces IF piece <> ''] AS words,
    coalesce(list_aggregate(words, 'string_agg', ','), '') AS words_joined
FROM (
    SELECT *,
        [
            regexp_replace(piece, '[^a-zA-ZäÄöÖåÅ\p{Nd}]', '', 'g')
            FOR piece IN regexp_split_to_array(menu_raw, '[\t-\r\x{85}\p{Z}]')
        ] AS pieces
    FROM cleaned_menus
    WHERE is_loaded
)
