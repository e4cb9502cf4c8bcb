SELECT file_id,
    count(*) AS new_records,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_lag,
    max(lag) AS max_lag,
    count(*) FILTER (lag > 30) AS late_records
FROM (
    SELECT file_id, (modified_at::DATE - crash_day)::INT AS lag
    FROM (FROM records WHERE unique_id IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY unique_id))
    JOIN snapshots USING (file_id)
    WHERE folder = 'incremental' AND crash_day IS NOT NULL
)
GROUP BY file_id
