WITH sources (source_table, source_rows, keyless_rows) AS (
    SELECT 'menus', count(*), count(*) FILTER (id IS NULL OR menu_timestamp IS NULL) FROM menus
    UNION ALL
    SELECT 'user_reactions', count(*), count(*) FILTER (id IS NULL OR created_at IS NULL)
    FROM user_reactions
)
SELECT source_table, 1 AS run_number, source_rows,
    source_rows AS inserted_rows, source_rows AS target_rows
FROM sources
UNION ALL
SELECT source_table, 2, source_rows, keyless_rows, source_rows + keyless_rows FROM sources
