WITH visits AS (
    SELECT user_id, restaurant_name, date, reaction_type FROM dated_reviews
    QUALIFY row_number() OVER (
        PARTITION BY user_id, restaurant_name, date ORDER BY created_at DESC, id DESC
    ) = 1
),
waits AS (
    SELECT reaction_type,
        lead(date) OVER (PARTITION BY user_id, restaurant_name ORDER BY date) AS next_date,
        coalesce(next_date, max(date) OVER (PARTITION BY restaurant_name)) - date AS waited
    FROM visits
),
comebacks AS (
    SELECT reaction_type, waited::INTEGER AS wait_days,
        (
            SELECT count(*) FROM waits AS other
            WHERE other.reaction_type = waits.reaction_type AND other.waited >= waits.waited
        ) AS at_risk,
        count(*) AS returned
    FROM waits
    WHERE next_date IS NOT NULL
    GROUP BY reaction_type, waited
)
SELECT *,
    1 - product(1 - returned / at_risk) OVER (PARTITION BY reaction_type ORDER BY wait_days)
        AS return_share
FROM comebacks
