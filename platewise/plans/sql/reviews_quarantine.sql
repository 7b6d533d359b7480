SELECT * EXCLUDE (breaks_id, breaks_info, breaks_review),
    concat_ws(
        ',',
        CASE WHEN breaks_id THEN 'valid_id' END,
        CASE WHEN breaks_info THEN 'valid_info' END,
        CASE WHEN breaks_review THEN 'valid_review' END
    ) AS failed_rules
FROM checked_reviews
WHERE breaks_id OR breaks_info OR breaks_review
