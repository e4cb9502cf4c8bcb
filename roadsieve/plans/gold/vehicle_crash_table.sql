SELECT row_id, unique_id, collision_id, type_label AS vehicle_type, make_label AS vehicle_make, vehicle_year,
    s.crash_day, vehicle_age, crash_row_id, district, persons_injured,
    count(*) OVER (PARTITION BY collision_id) AS collision_vehicles
FROM silver s
LEFT JOIN crashes USING (collision_id)
