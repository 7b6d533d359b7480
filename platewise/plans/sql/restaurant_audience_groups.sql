WITH RECURSIVE links (here, there) AS (
    SELECT restaurant_a, restaurant_b FROM audience_overlaps WHERE overlap >= 0.25
    UNION ALL
    SELECT restaurant_b, restaurant_a FROM audience_overlaps WHERE overlap >= 0.25
),
reachable (restaurant_name, reached) AS (
    SELECT DISTINCT restaurant_name, restaurant_name FROM audiences
    UNION
    SELECT restaurant_name, there FROM reachable JOIN links ON here = reached
)
SELECT restaurant_name, min(reached) AS group_name, count(*) AS group_size
FROM reachable
GROUP BY restaurant_name
