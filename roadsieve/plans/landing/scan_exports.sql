SELECT file_id,
    unmarked(e.unique_id) AS unique_id,
    unmarked(e.collision_id) AS collision_id,
    unmarked(e.vehicle_type) AS vehicle_type,
    unmarked(e.vehicle_make) AS vehicle_make,
    unmarked(e.vehicle_year) AS vehicle_year
FROM export_records e
WHERE header IS NOT NULL AND file_id NOT IN (SELECT file_id FROM export_records WHERE broken)
