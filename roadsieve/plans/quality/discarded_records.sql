SELECT row_id, v.file_id, v.unique_id AS raw_unique_id, v.collision_id AS raw_collision_id, dq_reasons,
    CASE
        WHEN v.unique_id IS NULL THEN 'absent'
        WHEN is_marker(v.unique_id) THEN 'marker'
        WHEN trimmed(v.unique_id) = '' THEN 'blank'
        WHEN r.unique_id IS NULL THEN 'not_integer'
        ELSE 'ok'
    END AS unique_id_cause,
    CASE WHEN v.collision_id IS NULL THEN 'absent' WHEN is_marker(v.collision_id) THEN 'marker' ELSE 'ok' END
        AS collision_id_cause
FROM records r
JOIN bronze_vehicles v USING (row_id)
WHERE route = 'discard'
