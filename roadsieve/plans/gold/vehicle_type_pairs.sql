WITH types AS (
    SELECT collision_id, type_label, count(*) AS n FROM silver_by_key WHERE collision_id NOT IN ('', '0') GROUP BY ALL
)
SELECT type_a, type_b, count(*) AS collisions, sum(pairs)::BIGINT AS vehicle_pairs
FROM (
    SELECT a.type_label AS type_a, b.type_label AS type_b, if(type_a = type_b, a.n * (a.n - 1) // 2, a.n * b.n) AS pairs
    FROM types a
    JOIN types b ON a.collision_id = b.collision_id AND a.type_label <= b.type_label
)
WHERE pairs > 0
GROUP BY ALL
