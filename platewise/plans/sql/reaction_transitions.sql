SELECT restaurant_name, from_reaction, reaction_type AS to_reaction,
    count(*) AS transitions,
    count(DISTINCT id) AS review_count,
    avg(epoch_us(created_at) - epoch_us(since)) / 1e6 AS mean_seconds
FROM (
    SELECT *,
        lag(reaction_type) OVER versions AS from_reaction,
        lag(created_at) OVER versions AS since
    FROM review_versions
    WINDOW versions AS (PARTITION BY id ORDER BY created_at)
)
WHERE from_reaction IS NOT NULL
GROUP BY ALL
