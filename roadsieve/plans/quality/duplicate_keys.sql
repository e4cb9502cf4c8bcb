SELECT file_id, unique_id,
    count(*) AS copies,
    count(DISTINCT (collision_id, vehicle_type, vehicle_make, vehicle_year)) AS variants,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM records
WHERE unique_id IS NOT NULL
GROUP BY ALL
HAVING copies > 1
