SELECT collision_id,
    count(*) AS vehicles,
    min(crash_day) AS first_crash_day,
    min(vehicle_year) AS oldest_year,
    max(vehicle_year) AS newest_year,
    (sum(aboard) FILTER (aboard BETWEEN 0 AND 99))::BIGINT AS occupants,
    list_sort(list(DISTINCT type_label)) AS vehicle_types
FROM (SELECT *, integer_of(vehicle_occupants) AS aboard FROM silver_by_key)
GROUP BY collision_id
