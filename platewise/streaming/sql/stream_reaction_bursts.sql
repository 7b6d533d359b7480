WITH presses AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, id)
            + INTERVAL 5 MINUTE AS follows_pause
    FROM (SELECT DISTINCT user_id, id, created_at FROM valid_reviews)
),
runs AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY created_at) AS run
    FROM presses
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS presses, count(DISTINCT id) AS review_count
FROM runs
GROUP BY user_id, run
HAVING count(*) >= 10
