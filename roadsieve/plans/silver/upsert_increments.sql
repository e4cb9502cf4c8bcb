SELECT m.unique_id, m.collision_id, m.vehicle_type, m.vehicle_make, m.vehicle_year, m.row_id, m.file_id,
    CASE WHEN base.row_id IS NULL THEN 'inserted' WHEN base.row_id = m.row_id THEN 'kept' ELSE 'updated' END AS outcome
FROM merged_by_key m
LEFT JOIN silver_by_key base USING (unique_id)
