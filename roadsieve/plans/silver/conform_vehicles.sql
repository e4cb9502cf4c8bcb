SELECT row_id, file_id, unique_id, collision_id, vehicle_type, vehicle_make, vehicle_year FROM records
