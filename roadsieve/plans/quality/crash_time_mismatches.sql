SELECT row_id, unique_id, collision_id, crash_row_id,
    date_diff('minute', c.crash_day + c.crash_time[:5]::TIME, s.crash_day + s.own_time[:5]::TIME) AS minutes_apart
FROM (SELECT *, time_of(crash_time) AS own_time FROM silver) s
JOIN crashes c USING (collision_id)
WHERE minutes_apart <> 0
