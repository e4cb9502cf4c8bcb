SELECT row_id, crash_time AS raw_time, time_of(crash_time) AS time_of_day FROM bronze_vehicles
