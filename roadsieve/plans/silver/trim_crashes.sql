SELECT row_id,
    trimmed(c.collision_id) AS collision_id,
    trimmed(c.crash_date) AS crash_date,
    trimmed(c.crash_time) AS crash_time,
    trimmed(c.district) AS district,
    trimmed(c.zip_code) AS zip_code,
    trimmed(c.latitude) AS latitude,
    trimmed(c.longitude) AS longitude,
    trimmed(c.street_name) AS street_name,
    trimmed(c.persons_injured) AS persons_injured,
    trimmed(c.persons_killed) AS persons_killed
FROM bronze_crashes c
