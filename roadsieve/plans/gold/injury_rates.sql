SELECT type_label AS vehicle_type,
    CASE
        WHEN vehicle_age >= 20 THEN '20_plus'
        WHEN vehicle_age >= 10 THEN '10_to_19'
        WHEN vehicle_age >= 5 THEN '5_to_9'
        WHEN vehicle_age < 5 THEN 'under_5'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS vehicles,
    count(*) FILTER (persons_injured > 0) AS injury_vehicles,
    injury_vehicles / vehicles AS injury_rate
FROM silver
JOIN crashes USING (collision_id)
WHERE persons_injured >= 0
GROUP BY type_label, age_band
