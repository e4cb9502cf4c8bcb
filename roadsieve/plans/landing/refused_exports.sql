SELECT file_id, file_name,
    CASE WHEN file_name IS NULL THEN 'unlisted' WHEN header IS NULL THEN 'no_header' ELSE 'broken_record' END AS cause,
    count(*) AS unreadable_records,
    min(line_id) AS first_line_id
FROM export_records
WHERE header IS NULL OR broken
GROUP BY ALL
