WITH latest AS (
    SELECT * FROM records JOIN snapshots USING (file_id)
    WHERE folder = 'full' AND unique_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY file_id, unique_id)
)
SELECT unique_id,
    count(*) AS snapshots_quarantined,
    min(q.modified_at)::DATE AS first_quarantined,
    max(q.modified_at)::DATE AS last_quarantined,
    CASE n.route WHEN 'clean' THEN 'fixed' WHEN 'quarantine' THEN 'open' WHEN 'discard' THEN 'discarded' ELSE 'gone' END
        AS status
FROM (FROM latest WHERE route = 'quarantine') q
LEFT JOIN (FROM latest WHERE snapshot_age = 1) n USING (unique_id)
GROUP BY unique_id, n.route
