SELECT unnest(['raw', 'links', 'characters', 'lower', 'lemmas', 'words']) AS stage,
    id,
    unnest([
        menu_raw, without_links, plain_characters, clean_text,
        coalesce(list_aggregate(lemmas, 'string_agg', ' '), ''),
        coalesce(list_aggregate(words, 'string_agg', ' '), '')
    ]) AS stage_text
FROM (FROM worded_menus ORDER BY id, menu_timestamp, menu_date, restaurant_name, menu_raw LIMIT 1)
