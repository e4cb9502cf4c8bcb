WITH marked AS (
    SELECT *,
        row_number() OVER in_order = 1
            OR collision_id IS DISTINCT FROM lag(collision_id) OVER in_order
            OR vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER in_order
            OR vehicle_make IS DISTINCT FROM lag(vehicle_make) OVER in_order
            OR vehicle_year IS DISTINCT FROM lag(vehicle_year) OVER in_order AS starts
    FROM records JOIN snapshots USING (file_id)
    WHERE folder IN ('full', 'incremental') AND route <> 'discard'
    WINDOW in_order AS (PARTITION BY unique_id ORDER BY row_id)
),
versions AS (
    SELECT unique_id, collision_id, vehicle_type, vehicle_make, vehicle_year, version_no,
        arg_min(modified_at, row_id)::DATE AS valid_from,
        count(*) AS deliveries
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY unique_id ORDER BY row_id))::INT AS version_no FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (deliveries),
    lead(valid_from) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
    deliveries
FROM versions
