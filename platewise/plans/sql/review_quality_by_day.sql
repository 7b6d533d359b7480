SELECT created_at::DATE AS date,
    count(*) AS total_rows,
    count(*) FILTER (breaks_id) AS failed_id,
    count(*) FILTER (breaks_info) AS failed_info,
    count(*) FILTER (breaks_review) AS failed_review,
    count(*) FILTER (breaks_id OR breaks_info OR breaks_review) AS dropped_rows,
    dropped_rows / total_rows AS dropped_share
FROM checked_reviews
GROUP BY 1
