SELECT collision_id,
    coalesce(v.n, 0) AS vehicle_rows,
    coalesce(c.n, 0) AS crash_rows,
    CASE WHEN c.n IS NULL THEN 'no_crash' WHEN v.n IS NULL THEN 'no_vehicles' WHEN c.n > 1 THEN 'repeated_crash' END
        AS problem
FROM (SELECT collision_id, count(*) AS n FROM silver GROUP BY ALL) v
FULL JOIN (SELECT collision_id, count(*) AS n FROM crash_records GROUP BY ALL) c USING (collision_id)
WHERE collision_id <> '' AND problem IS NOT NULL
