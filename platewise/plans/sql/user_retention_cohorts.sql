WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort_month
        FROM valid_reviews
        GROUP BY user_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_later,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM valid_reviews JOIN members USING (user_id)
GROUP BY cohort_month, months_later, cohort_users
