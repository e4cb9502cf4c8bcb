WITH years AS (
    SELECT crash_year,
        count(*) AS vehicles,
        count(DISTINCT collision_id) AS collisions,
        avg(vehicle_age) AS mean_age,
        median(vehicle_age::DOUBLE) AS median_age
    FROM silver
    GROUP BY crash_year
)
SELECT y.*, y.vehicles - earlier.vehicles AS vehicles_change
FROM years y
LEFT JOIN years earlier ON earlier.crash_year = y.crash_year - 1
