SELECT '2026-02-27' AS run_date, 'total_' || name AS metric, count(route) AS value
FROM (VALUES ('rows_read'), ('clean'), ('quarantine'), ('discard')) totals(name)
LEFT JOIN feed ON name IN ('rows_read', route)
GROUP BY name
