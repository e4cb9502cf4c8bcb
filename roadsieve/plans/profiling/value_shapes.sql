SELECT column_name,
    regexp_replace(regexp_replace(field_value, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS row_count,
    count(DISTINCT field_value) AS distinct_count,
    min(field_value) AS example
FROM (SELECT column_name, tidy(raw_value) AS field_value FROM raw_values)
WHERE column_name IN ('unique_id', 'collision_id', 'crash_date', 'crash_time', 'vehicle_year')
    AND field_value IS NOT NULL
GROUP BY ALL
