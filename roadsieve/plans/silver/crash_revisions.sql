SELECT collision_id, deliveries,
    concat_ws(';',
        if(o.crash_day IS DISTINCT FROM n.crash_day, 'crash_date', NULL),
        if(o.crash_time IS DISTINCT FROM n.crash_time, 'crash_time', NULL),
        if(o.district IS DISTINCT FROM n.district, 'district', NULL),
        if(o.persons_injured IS DISTINCT FROM n.persons_injured, 'persons_injured', NULL),
        if(o.persons_killed IS DISTINCT FROM n.persons_killed, 'persons_killed', NULL)
    ) AS changed_fields,
    try(n.persons_injured - o.persons_injured) AS injured_change,
    try(n.persons_killed - o.persons_killed) AS killed_change
FROM (
    SELECT *, count(*) OVER (PARTITION BY collision_id) AS deliveries
    FROM crash_records
    QUALIFY crash_row_id = min(crash_row_id) OVER (PARTITION BY collision_id)
) o
JOIN crashes n USING (collision_id)
WHERE changed_fields <> ''
