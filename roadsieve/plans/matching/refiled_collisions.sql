WITH RECURSIVE reports AS MATERIALIZED (
    SELECT DISTINCT collision_id, crash_day, tidy(vehicle_id) AS vehicle FROM silver WHERE collision_id NOT IN ('', '0')
),
links AS MATERIALIZED (
    SELECT DISTINCT a.collision_id AS near, b.collision_id AS far
    FROM reports a
    JOIN reports b USING (crash_day, vehicle)
    WHERE length(vehicle) >= 8
),
reached(collision_id, other) AS (
    SELECT collision_id, collision_id FROM reports
    UNION
    SELECT collision_id, far FROM reached JOIN links ON near = other
)
SELECT collision_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY collision_id
