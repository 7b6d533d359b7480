SELECT 'valid_id' AS rule_name,
    count(*) FILTER (NOT breaks_id) AS passed, count(*) FILTER (breaks_id) AS failed
FROM checked_reviews
UNION ALL
SELECT 'valid_info', count(*) FILTER (NOT breaks_info), count(*) FILTER (breaks_info)
FROM checked_reviews
UNION ALL
SELECT 'valid_review', count(*) FILTER (NOT breaks_review), count(*) FILTER (breaks_review)
FROM checked_reviews
