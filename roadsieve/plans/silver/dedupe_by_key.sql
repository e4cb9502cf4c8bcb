SELECT unique_id, collision_id, vehicle_type, vehicle_make, vehicle_year, row_id, copies
FROM silver_by_key
JOIN (SELECT unique_id, count(*) AS copies FROM silver GROUP BY ALL) USING (unique_id)
