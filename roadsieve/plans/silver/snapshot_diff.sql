WITH latest AS (
    SELECT * FROM records JOIN snapshots USING (file_id)
    WHERE folder = 'full' AND unique_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_id, unique_id)
)
SELECT unique_id,
    CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(';',
        if(o.collision_id IS DISTINCT FROM n.collision_id, 'collision_id', NULL),
        if(o.vehicle_type IS DISTINCT FROM n.vehicle_type, 'vehicle_type', NULL),
        if(o.vehicle_make IS DISTINCT FROM n.vehicle_make, 'vehicle_make', NULL),
        if(o.vehicle_year IS DISTINCT FROM n.vehicle_year, 'vehicle_year', NULL)
    ) END AS changed_fields,
    o.row_id AS old_row_id,
    n.row_id AS new_row_id
FROM (FROM latest WHERE snapshot_age = 2) o
FULL JOIN (FROM latest WHERE snapshot_age = 1) n USING (unique_id)
WHERE changed_fields IS DISTINCT FROM ''
