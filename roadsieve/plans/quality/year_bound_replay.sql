SELECT current_year::INT AS current_year,
    count(*) FILTER (replayed = 'clean') AS clean_rows,
    count(*) FILTER (replayed = 'quarantine') AS quarantine_rows,
    count(*) FILTER (replayed = 'discard') AS discard_rows,
    count(*) FILTER (replayed <> route) AS rerouted_rows
FROM (
    SELECT current_year, route,
        CASE
            WHEN no_id THEN 'discard'
            WHEN vehicle_year BETWEEN 1900 AND current_year + 1 THEN 'clean'
            WHEN row_id IS NOT NULL THEN 'quarantine'
        END AS replayed
    FROM range(2024, 2029) years(current_year)
    LEFT JOIN (SELECT *, unnest(range(2024, 2029)) AS current_year FROM current_records) USING (current_year)
)
GROUP BY ALL
