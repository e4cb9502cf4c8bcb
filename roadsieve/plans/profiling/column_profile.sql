SELECT column_name,
    count(row_id) AS row_count,
    count(row_id) FILTER (raw_value IS NULL) AS null_count,
    count(*) FILTER (is_marker(raw_value)) AS marker_count,
    count(*) FILTER (raw_value <> '' AND trimmed(raw_value) = '') AS blank_count,
    count(*) FILTER (trimmed(raw_value) NOT IN ('', raw_value)) AS padded_count,
    count(DISTINCT tidy(raw_value)) AS distinct_count,
    max(length(raw_value))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE bronze_vehicles) WHERE column_type = 'VARCHAR')
LEFT JOIN raw_values USING (column_name)
GROUP BY column_name
