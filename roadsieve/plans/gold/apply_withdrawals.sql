WITH delivered AS (
    SELECT s.file_id
    FROM snapshots s, snapshots earlier, snapshots later
    WHERE (earlier.folder, earlier.snapshot_age) = ('full', 2) AND (later.folder, later.snapshot_age) = ('full', 1)
        AND (s.file_id = earlier.file_id
            OR s.folder = 'incremental' AND s.modified_at > earlier.modified_at AND s.modified_at <= later.modified_at)
),
held AS (
    SELECT *, unique_id IN (SELECT unique_id FROM current_records WHERE unique_id IS NOT NULL) AS stays
    FROM records SEMI JOIN delivered USING (file_id)
    WHERE route = 'clean'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_id)
)
SELECT unique_id, collision_id, vehicle_type, vehicle_make, vehicle_year, row_id, crash_year,
    if(stays, 'kept', 'withdrawn') AS outcome,
    count(*) FILTER (stays) OVER (PARTITION BY crash_year, type_label) AS gold_vehicles
FROM held
