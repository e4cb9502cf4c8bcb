SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, field_value))::INT AS value_rank,
    field_value, row_count,
    row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, tidy(raw_value) AS field_value, count(*) AS row_count FROM raw_values GROUP BY ALL)
WHERE field_value IS NOT NULL
QUALIFY value_rank <= 10
