SELECT crash_weekday::INT AS crash_weekday, crash_hour::INT AS crash_hour,
    count(row_id) AS vehicles,
    count(DISTINCT collision_id) AS collisions
FROM (SELECT crash_weekday, unnest(range(24)) AS crash_hour FROM range(1, 8) days(crash_weekday))
LEFT JOIN (
    SELECT row_id, collision_id, isodow(crash_day) AS crash_weekday, time_of(crash_time)[:2]::INT AS crash_hour
    FROM silver
) USING (crash_weekday, crash_hour)
GROUP BY ALL
