SELECT row_id, file_id, unique_id, collision_id, vehicle_type, vehicle_make, vehicle_year, crash_year
FROM records
WHERE route = 'clean' AND crash_year IS NOT NULL AND file_id = CASE
    WHEN crash_year = 2024 THEN (FROM newest_full)
    ELSE (SELECT arg_max(file_id, snapshot_age) FROM snapshots WHERE folder = 'full')
END
