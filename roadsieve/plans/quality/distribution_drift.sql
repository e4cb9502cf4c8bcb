WITH shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY file_id, column_name) AS part
    FROM (
        SELECT file_id, column_name, label_of(raw_value) AS category, count(*) AS n
        FROM raw_values
        WHERE column_name IN ('vehicle_type', 'vehicle_make', 'vehicle_year')
        GROUP BY ALL
    )
),
delivered AS (
    FROM shares WHERE file_id IN (SELECT file_id FROM snapshots WHERE folder = 'incremental')
),
expected AS (
    FROM (SELECT DISTINCT file_id, column_name FROM delivered)
    JOIN (SELECT column_name, category, part FROM shares SEMI JOIN newest_full USING (file_id)) USING (column_name)
)
SELECT file_id, column_name,
    sum(abs(coalesce(d.part, 0) - coalesce(e.part, 0))) / 2 AS distance,
    sum(if(e.part IS NULL, d.n, 0))::BIGINT AS unseen_rows
FROM delivered d
FULL JOIN expected e USING (file_id, column_name, category)
GROUP BY file_id, column_name
HAVING count(e.part) > 0
