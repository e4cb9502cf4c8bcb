SELECT file_id, file_name,
    first(file_id) OVER (PARTITION BY contents ORDER BY modified_at, file_id) AS original_file_id,
    len(contents) AS rows_read
FROM (
    SELECT file_id, list_sort(list(list_value(*COLUMNS(* EXCLUDE (row_id, file_id))))) AS contents
    FROM bronze_vehicles
    GROUP BY file_id
)
JOIN bronze_files USING (file_id)
QUALIFY file_id <> original_file_id
