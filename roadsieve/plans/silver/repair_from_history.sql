SELECT q.row_id, unique_id, q.collision_id,
    q.vehicle_year AS old_year,
    donor.vehicle_year AS new_year,
    donor.row_id AS donor_row_id,
    coalesce(donor.route, q.route) AS route
FROM (FROM current_records WHERE route = 'quarantine') q
LEFT JOIN (
    FROM records WHERE route = 'clean' QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_id)
) donor USING (unique_id)
