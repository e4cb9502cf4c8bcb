SELECT row_id, reasons AS dq_reasons,
    CASE WHEN no_id THEN 'discard' WHEN reasons <> '' THEN 'quarantine' ELSE 'clean' END AS route
FROM (
    SELECT row_id, no_id, concat_ws(';',
        if(bad_year, 'invalid_vehicle_year_range', NULL),
        if(tidy(vehicle_occupants) IS NOT NULL AND (integer_of(vehicle_occupants) BETWEEN 0 AND 99) IS NOT TRUE,
            'invalid_occupants', NULL),
        if(tidy(driver_sex) NOT IN ('M', 'F', 'U'), 'invalid_driver_sex', NULL),
        if(time_of(crash_time) IS NULL, 'invalid_crash_time', NULL),
        if(vehicle_year > crash_year + 1, 'year_after_crash', NULL),
        if(no_id, 'discard_missing_id', NULL)
    ) AS reasons
    FROM records
)
