-- Tables that the jobs' statements share.

-- Age 1 is a folder's newest snapshot.
snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name, file_id) AS snapshot_age
    FROM bronze_files
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
),
newest_full AS (
    SELECT file_id FROM snapshots WHERE folder = 'full' AND snapshot_age = 1
),
records AS (
    SELECT *,
        year(crash_day)::INT AS crash_year,
        concat_ws(';', if(bad_year, 'invalid_vehicle_year_range', NULL), if(no_id, 'discard_missing_id', NULL))
            AS dq_reasons,
        CASE WHEN no_id THEN 'discard' WHEN bad_year THEN 'quarantine' ELSE 'clean' END AS route
    FROM (
        SELECT *,
            vehicle_year IS NULL OR vehicle_year NOT BETWEEN 1900 AND 2027 AS bad_year,
            unique_id IS NULL OR collision_id IS NULL AS no_id
        FROM (
            SELECT * REPLACE (
                    integer_of(v.unique_id) AS unique_id,
                    tidy(v.collision_id) AS collision_id,
                    tidy(v.vehicle_type) AS vehicle_type,
                    tidy(v.vehicle_make) AS vehicle_make,
                    integer_of(v.vehicle_year) AS vehicle_year
                ),
                label_of(v.vehicle_type) AS type_label,
                label_of(v.vehicle_make) AS make_label,
                day_of(v.crash_date) AS crash_day
            FROM bronze_vehicles v
        )
    )
),
current_records AS (
    SELECT * FROM records SEMI JOIN newest_full USING (file_id)
),
silver AS (
    SELECT *, (crash_year - vehicle_year)::INT AS vehicle_age FROM current_records WHERE route = 'clean'
),
silver_by_key AS (
    SELECT * FROM silver QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_id)
),
-- silver_by_key after merging the clean records of all later incremental snapshots.
merged_by_key AS (
    SELECT *
    FROM records
    WHERE route = 'clean' AND file_id IN (
        FROM newest_full
        UNION
        SELECT file_id FROM snapshots
        WHERE folder = 'incremental'
            AND modified_at > (SELECT modified_at FROM snapshots JOIN newest_full USING (file_id))
    )
    QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_id)
),
crash_records AS (
    SELECT row_id AS crash_row_id,
        tidy(c.collision_id) AS collision_id,
        day_of(c.crash_date) AS crash_day,
        time_of(c.crash_time) AS crash_time,
        tidy(c.district) AS district,
        integer_of(c.persons_injured) AS persons_injured,
        integer_of(c.persons_killed) AS persons_killed
    FROM bronze_crashes c
),
crashes AS (
    SELECT * FROM crash_records
    WHERE collision_id <> ''
    QUALIFY crash_row_id = max(crash_row_id) OVER (PARTITION BY collision_id)
),
raw_values AS (
    SELECT * FROM bronze_vehicles
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_id))))
),
feed AS (
    SELECT * EXCLUDE (bad_year, no_id),
        concat_ws(';', if(bad_year, 'invalid_vehicle_year_range', NULL), if(no_id, 'discard_missing_id', NULL))
            AS dq_reasons,
        CASE WHEN no_id THEN 'discard' WHEN bad_year THEN 'quarantine' ELSE 'clean' END AS route
    FROM (
        SELECT * REPLACE ('2026-02-27' AS run_date),
            vehicle_year IS NULL OR vehicle_year NOT BETWEEN 1900 AND 2027 AS bad_year,
            unique_id IS NULL OR collision_id IS NULL AS no_id
        FROM typed_vehicles
    )
),
-- A record of a hand-made export is well formed if its fields, read from the left, use up all its text.
export_records AS (
    SELECT line_id, file_id, file_name, header,
        array_to_string(fields, ',') <> raw_text OR len(fields) > len(header) AS broken,
        texts[list_position(header, 'UNIQUE_ID')] AS unique_id,
        texts[list_position(header, 'COLLISION_ID')] AS collision_id,
        texts[list_position(header, 'VEHICLE_TYPE')] AS vehicle_type,
        texts[list_position(header, 'VEHICLE_MAKE')] AS vehicle_make,
        texts[list_position(header, 'VEHICLE_YEAR')] AS vehicle_year
    FROM (
        SELECT *, [
            replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"', '')
            FOR f IN fields
        ] AS texts
        FROM (
            SELECT line_id, file_id, file_name, raw_text,
                string_split(header_line, ',') AS header,
                regexp_extract_all(',' || raw_text, ',((?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?)', 1) AS fields
            FROM bronze_lines LEFT JOIN bronze_files USING (file_id)
            WHERE NOT regexp_full_match(raw_text, '[ \t]*')
        )
    )
)
