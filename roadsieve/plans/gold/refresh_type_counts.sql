SELECT crash_year, type_label AS vehicle_type,
    count(*) FILTER (NOT is_after) AS vehicles_before,
    count(*) FILTER (is_after) AS vehicles_after
FROM (
    SELECT crash_year, type_label, false AS is_after FROM silver_by_key
    UNION ALL
    SELECT crash_year, type_label, true FROM merged_by_key
)
GROUP BY crash_year, type_label
