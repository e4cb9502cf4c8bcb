WITH headers AS (SELECT *, coalesce(string_split(header_line, ','), []) AS header FROM snapshots)
SELECT later.file_id, later.folder, earlier.file_id AS previous_file_id,
    list_sort(list_distinct([n FOR n IN later.header IF NOT list_contains(earlier.header, n)])) AS added_columns,
    list_sort(list_distinct([n FOR n IN earlier.header IF NOT list_contains(later.header, n)])) AS removed_columns
FROM headers later
JOIN headers earlier ON earlier.folder = later.folder AND earlier.snapshot_age = later.snapshot_age + 1
WHERE later.header <> earlier.header
