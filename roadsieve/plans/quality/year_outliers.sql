SELECT row_id, unique_id, make_label AS vehicle_make, vehicle_year, lower_quartile, upper_quartile
FROM silver
JOIN (
    SELECT make_label,
        list(vehicle_year ORDER BY vehicle_year)[(count(*) + 3) // 4] AS lower_quartile,
        list(vehicle_year ORDER BY vehicle_year)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM silver
    GROUP BY make_label
) USING (make_label)
WHERE greatest(lower_quartile - vehicle_year, vehicle_year - upper_quartile) > 3 * (upper_quartile - lower_quartile)
