WITH kinds AS (
    SELECT file_id, column_name,
        CASE
            WHEN integer_of(raw_value) IS NOT NULL THEN 'integer'
            WHEN day_of(raw_value) IS NOT NULL THEN 'day'
            WHEN time_of(raw_value) IS NOT NULL THEN 'time'
            ELSE 'text'
        END AS kind,
        count(*) AS n
    FROM raw_values
    WHERE column_name IN ('unique_id', 'crash_date', 'crash_time', 'vehicle_make', 'vehicle_model', 'vehicle_year')
        AND NOT is_marker(raw_value)
    GROUP BY ALL
)
SELECT file_id, column_name,
    first(kind) OVER (PARTITION BY column_name ORDER BY overall DESC, kind) AS usual_kind,
    kind AS found_kind,
    n / sum(n) OVER (PARTITION BY file_id, column_name) AS found_share
FROM (SELECT *, sum(n) OVER (PARTITION BY column_name, kind) AS overall FROM kinds)
QUALIFY found_kind <> usual_kind AND found_share >= 0.2
