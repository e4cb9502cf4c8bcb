WITH ranks AS (
    SELECT crash_year,
        (row_number() OVER (PARTITION BY crash_year ORDER BY count(*) DESC, make_label))::INT AS make_rank,
        make_label AS vehicle_make,
        count(*) AS vehicles
    FROM silver
    WHERE crash_year IS NOT NULL AND make_label <> 'UNKNOWN'
    GROUP BY crash_year, make_label
)
SELECT r.*, earlier.make_rank AS previous_rank
FROM ranks r
LEFT JOIN ranks earlier ON earlier.crash_year = r.crash_year - 1 AND earlier.vehicle_make = r.vehicle_make
WHERE r.make_rank <= 10
