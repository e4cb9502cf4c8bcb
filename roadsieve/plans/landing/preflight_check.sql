SELECT folder,
    CASE WHEN file_id IS NULL THEN 'no_csv' WHEN missing_columns = '' THEN 'ready' ELSE 'missing_columns' END AS status,
    file_id, file_name, missing_columns, record_count
FROM (SELECT DISTINCT folder FROM bronze_files)
LEFT JOIN (
    SELECT folder, file_id, file_name,
        coalesce(array_to_string([
            name FOR name IN ['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR']
            IF NOT list_contains(string_split(coalesce(header_line, ''), ','), name)
        ], ','), '') AS missing_columns,
        (SELECT count(*) FROM bronze_vehicles v WHERE v.file_id = s.file_id)
            + (SELECT count(*) FROM bronze_lines l WHERE l.file_id = s.file_id) AS record_count
    FROM snapshots s
    WHERE snapshot_age = 1
) USING (folder)
