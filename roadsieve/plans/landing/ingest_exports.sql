WITH checked AS (
    SELECT *,
        CASE
            WHEN list_has_all(header, ['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'])
                IS NOT TRUE THEN 'missing_columns'
            WHEN broken THEN 'broken_record'
        END AS rejection
    FROM export_records
),
typed AS (
    SELECT line_id, file_id,
        integer_of(c.unique_id) AS unique_id,
        tidy(c.collision_id) AS collision_id,
        tidy(c.vehicle_type) AS vehicle_type,
        tidy(c.vehicle_make) AS vehicle_make,
        integer_of(c.vehicle_year) AS vehicle_year
    FROM checked c
    WHERE rejection IS NULL
)
SELECT * EXCLUDE (bad_year, no_id),
    concat_ws(';', if(bad_year, 'invalid_vehicle_year_range', NULL), if(no_id, 'discard_missing_id', NULL))
        AS dq_reasons,
    CASE WHEN no_id THEN 'discard' WHEN bad_year THEN 'quarantine' ELSE 'clean' END AS route
FROM (
    SELECT *,
        vehicle_year IS NULL OR vehicle_year NOT BETWEEN 1900 AND 2027 AS bad_year,
        unique_id IS NULL OR collision_id IS NULL AS no_id
    FROM typed
)
UNION ALL BY NAME
SELECT line_id, file_id, rejection AS dq_reasons, 'reject' AS route FROM checked WHERE rejection IS NOT NULL
