SELECT file_id, file_name,
    count(row_id) AS rows_read,
    count(*) FILTER (route = 'clean') AS clean_rows,
    rows_read > 0 AND clean_rows * 5 >= rows_read * 4 AS published,
    if(published, clean_rows, 0) AS stored_rows
FROM snapshots
LEFT JOIN records USING (file_id)
WHERE folder = 'incremental'
GROUP BY file_id, file_name
