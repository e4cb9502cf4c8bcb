SELECT file_id, folder, file_name,
    count(*) AS rows_read,
    count(*) FILTER (route = 'clean') AS clean_rows,
    count(*) FILTER (route = 'quarantine') AS quarantine_rows,
    count(*) FILTER (route = 'discard') AS discard_rows,
    count(*) FILTER (bad_year) AS invalid_year_rows,
    count(*) FILTER (bad_year AND no_id) AS both_reasons_rows,
    clean_rows / rows_read AS clean_share
FROM records
LEFT JOIN bronze_files USING (file_id)
GROUP BY file_id, folder, file_name
