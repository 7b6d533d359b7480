WITH keyed AS (
    SELECT * FROM (
        SELECT 'menus', true, id, menu_timestamp, to_json(t) FROM menus t
        UNION ALL
        SELECT 'menus', false, id, menu_timestamp, to_json(t) FROM menus_bronze t
        UNION ALL
        SELECT 'user_reactions', true, id, created_at, to_json(t) FROM user_reactions t
        UNION ALL
        SELECT 'user_reactions', false, id, created_at, to_json(t) FROM user_reviews_bronze t
    ) AS both_sides (source_table, is_source, id, saved_at, content)
    WHERE id IS NOT NULL AND saved_at IS NOT NULL
),
sent AS (SELECT * FROM keyed WHERE is_source),
logged AS (SELECT * FROM keyed WHERE NOT is_source)
SELECT source_table, id, 'not_loaded' AS finding FROM sent ANTI JOIN logged USING (source_table, id)
UNION
SELECT source_table, id, 'deleted' FROM logged ANTI JOIN sent USING (source_table, id)
UNION
SELECT source_table, id, 'new_version'
FROM (FROM sent SEMI JOIN logged USING (source_table, id))
ANTI JOIN logged USING (source_table, id, saved_at)
UNION
SELECT source_table, id, 'lost_edit'
FROM (FROM sent SEMI JOIN logged USING (source_table, id, saved_at))
ANTI JOIN logged USING (source_table, content)
