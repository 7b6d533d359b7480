-- The terms that the other files in this folder, and those of the streaming jobs, are written in.
-- DuckDB's \s and \d know only ASCII, so Unicode's white space and digits are spelt out.
WITH complete_reviews AS (
    SELECT * FROM user_reviews_bronze WHERE COLUMNS(*) IS NOT NULL
),
valid_reviews AS (
    SELECT * FROM complete_reviews WHERE reaction_type IN ('like', 'neutral', 'dislike')
),
review_versions AS (
    SELECT * FROM valid_reviews
    QUALIFY row_number() OVER (
        PARTITION BY id, created_at
        ORDER BY message_id DESC, user_id DESC, reaction_type DESC, restaurant_name DESC
    ) = 1
),
current_reviews AS (
    SELECT * FROM review_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
),
dated_reviews AS (
    SELECT *,
        created_at::DATE AS date,
        year(created_at)::INTEGER AS year,
        month(created_at)::INTEGER AS month,
        day(created_at)::INTEGER AS day
    FROM current_reviews
),
daily_counts AS (
    SELECT restaurant_name, date, year, month, day,
        count(*) FILTER (reaction_type = 'like') AS positive_reviews,
        count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
        count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
        count(*) AS total_reviews
    FROM dated_reviews
    GROUP BY ALL
),
period_stats AS (
    SELECT
        CASE grouping(restaurant_name, month)
            WHEN 0 THEN 'restaurant_month' WHEN 1 THEN 'restaurant_year'
            WHEN 2 THEN 'total_month' ELSE 'total_year'
        END AS grain,
        restaurant_name, year, month,
        count(*) FILTER (reaction_type = 'like') AS positive_reviews,
        count(*) FILTER (reaction_type = 'neutral') AS neutral_reviews,
        count(*) FILTER (reaction_type = 'dislike') AS negative_reviews,
        count(*) AS total_reviews,
        round(100000 * positive_reviews / total_reviews) / 1000 AS positives_of_total,
        round(100000 * neutral_reviews / total_reviews) / 1000 AS neutrals_of_total,
        round(100000 * negative_reviews / total_reviews) / 1000 AS negatives_of_total
    FROM dated_reviews
    GROUP BY year, CUBE (restaurant_name, month)
),
checked_reviews AS (
    SELECT *,
        id IS NULL AS breaks_id,
        user_id IS NULL OR message_id IS NULL OR created_at IS NULL OR restaurant_name IS NULL
            AS breaks_info,
        coalesce(reaction_type, '') NOT IN ('like', 'neutral', 'dislike') AS breaks_review
    FROM user_reviews_bronze
),
unloaded_reviews AS (
    SELECT * FROM user_reactions ANTI JOIN user_reviews_bronze USING (id, created_at)
),
current_reviews_after_load AS (
    SELECT * FROM (FROM user_reviews_bronze UNION ALL BY NAME FROM unloaded_reviews)
    WHERE COLUMNS(*) IS NOT NULL AND reaction_type IN ('like', 'neutral', 'dislike')
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY (created_at, message_id, user_id, reaction_type, restaurant_name) DESC
    ) = 1
),
audiences AS (
    SELECT restaurant_name, user_id, count(*) OVER (PARTITION BY restaurant_name) AS users
    FROM (SELECT DISTINCT restaurant_name, user_id FROM current_reviews)
),
audience_overlaps AS (
    SELECT a.restaurant_name AS restaurant_a, b.restaurant_name AS restaurant_b,
        a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
        shared_users / (a.users + b.users - shared_users) AS overlap
    FROM audiences a
    JOIN audiences b ON a.user_id = b.user_id AND a.restaurant_name < b.restaurant_name
    GROUP BY 1, 2, 3, 4
    HAVING shared_users >= 5
),
unloaded_menus AS (
    SELECT * FROM menus ANTI JOIN menus_bronze USING (id, menu_timestamp)
),
menus_with_status AS (
    SELECT *,
        CASE
            WHEN coalesce(menu_raw, '') = '' THEN 'missing'
            WHEN contains(menu_raw, 'SULJETTU') THEN 'closed'
            WHEN contains(menu_raw, 'Lounaslistaa ei löytynyt tälle päivälle') THEN 'not_found'
            ELSE 'open'
        END AS status
    FROM (
        SELECT *, true AS is_loaded FROM menus_bronze
        UNION ALL BY NAME
        SELECT *, false AS is_loaded FROM unloaded_menus
    )
),
logged_menus AS (
    SELECT * EXCLUDE (is_loaded) FROM menus_with_status WHERE is_loaded
),
day_menus AS (
    SELECT * FROM logged_menus
    WHERE restaurant_name IS NOT NULL AND menu_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_name, menu_date
        ORDER BY menu_timestamp DESC NULLS LAST, id DESC NULLS LAST, menu_raw DESC NULLS LAST
    ) = 1
),
cleaned_menus AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS menu_number,
        regexp_replace(menu_raw, 'http[^\t-\r\x{85}\p{Z}]+', '', 'g') AS without_links,
        regexp_replace(without_links, '[\t-\r\x{85}\p{Z}]*\([^)]*\)', ' ', 'g') AS without_notes,
        regexp_replace(without_notes, '[^a-zA-ZäÄöÖåÅ\p{Nd}]', ' ', 'g') AS plain_characters,
        lower(plain_characters) AS clean_text
    FROM (SELECT * FROM menus_with_status WHERE status = 'open' AND COLUMNS(*) IS NOT NULL)
),
cleaned_tokens AS (
    SELECT menu_number, place, token,
        form IS NOT NULL AS is_known,
        lower(coalesce(lemma, token)) AS base_form
    FROM (
        SELECT menu_number, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
        FROM (SELECT menu_number, string_split(clean_text, ' ') AS pieces FROM cleaned_menus)
    )
    LEFT JOIN word_forms ON form = token
    WHERE NOT regexp_full_match(token, '\p{Nd}*') AND token NOT IN (SELECT word FROM stop_words)
),
worded_menus_after_load AS (
    SELECT cleaned_menus.*,
        coalesce(base_forms, []) AS lemmas,
        [w FOR w IN lemmas IF w NOT IN ('sulo', 'brgr', 'burger', 'salaattipöytä')] AS words
    FROM cleaned_menus
    LEFT JOIN (
        SELECT menu_number, list(base_form ORDER BY place) AS base_forms
        FROM cleaned_tokens
        WHERE trim(base_form, ' ') <> ''
        GROUP BY menu_number
    ) USING (menu_number)
),
worded_menus AS (
    SELECT * FROM worded_menus_after_load WHERE is_loaded
),
menu_words AS (
    SELECT menu_number, restaurant_name, menu_date, unnest(words) AS word FROM worded_menus
),
word_counts AS (
    SELECT restaurant_name, word,
        upper(left(restaurant_name, 1)) || lower(substr(restaurant_name, 2)) AS display_name,
        count(*) AS frequency,
        count(DISTINCT menu_number) AS menu_count,
        row_number() OVER (
            PARTITION BY restaurant_name ORDER BY frequency DESC, word
        )::INTEGER AS word_rank
    FROM menu_words
    GROUP BY restaurant_name, word
)
