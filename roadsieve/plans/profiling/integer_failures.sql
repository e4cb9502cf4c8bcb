SELECT column_name, field_value,
    CASE
        WHEN field_value = '' THEN 'blank'
        WHEN NOT is_number(field_value) THEN 'not_a_number'
        WHEN power_of(field_value) < 0 THEN 'fraction'
        ELSE 'overflow'
    END AS cause,
    row_count, first_row_id
FROM (
    SELECT column_name, tidy(raw_value) AS field_value, count(*) AS row_count, min(row_id) AS first_row_id
    FROM raw_values
    WHERE column_name IN ('unique_id', 'vehicle_year', 'vehicle_occupants')
    GROUP BY ALL
)
WHERE field_value IS NOT NULL AND integer_of(field_value) IS NULL
