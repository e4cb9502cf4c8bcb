WITH RECURSIVE makes AS MATERIALIZED (
    SELECT make_label AS make, count(*) AS row_count FROM records WHERE make_label <> 'UNKNOWN' GROUP BY ALL
),
-- levenshtein() counts bytes here, so edits are spelled out on code points.
deletions AS MATERIALIZED (
    SELECT make, place, left(make, place - 1) || substr(make, place + 1) AS rest
    FROM (SELECT make, unnest(range(1, length(make) + 1)) AS place FROM makes WHERE length(make) >= 4)
),
one_way AS MATERIALIZED (
    SELECT a.make AS near, b.make AS far FROM deletions a JOIN deletions b USING (place, rest)
    UNION
    SELECT d.make, m.make FROM deletions d JOIN makes m ON m.make = d.rest WHERE length(m.make) >= 4
),
reached(make, other) AS (
    SELECT make, make FROM makes
    UNION
    SELECT make, far FROM reached JOIN (FROM one_way UNION SELECT far, near FROM one_way) ON near = other
)
SELECT m.make AS vehicle_make, m.row_count,
    first(o.make ORDER BY o.row_count DESC, o.make) AS canonical_make,
    count(*) AS cluster_labels
FROM reached r
JOIN makes m ON m.make = r.make
JOIN makes o ON o.make = r.other
GROUP BY m.make, m.row_count
